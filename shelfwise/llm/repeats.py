"""Removal of byte passages that occurred earlier in the corpus.

A passage of ``length`` bytes repeats if the same bytes start earlier. Sorting
all suffixes of a large corpus would need many times its size, so a sample of
suffixes stands for the rest: every window of ``length`` bytes is represented by
the least-hashed gram inside it, which equal windows share wherever they lie.
Suffixes are sorted in buckets by that gram. Windows next to each other with
the same representative are compared as one stretch. Where stretches with the
same gram differ, a window can only be in two of them if they also agree in the
bytes left or right of the gram; just the windows on such a side are sorted one
by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.tables import documents, stored

LENGTH = 100
_GRAM = 37
_PIECE = 1 << 20
_PLACE = np.uint64((1 << 22) - 1)
_SHORT = np.uint64((1 << 16) - 1)
_FACTOR = 0x9E3779B97F4A7C15
_LETTERS = np.random.default_rng(7).integers(0, 1 << 64, 256, np.uint64)


def _powers(factor: int, n: int) -> np.ndarray:
    steps = np.full(n, factor, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


class Hashes:
    """Hashes of any stretches of one piece of text, from running sums."""

    up = _powers(_FACTOR, _PIECE + 4096)
    down = _powers(pow(_FACTOR, -1, 1 << 64), _PIECE + 4096)

    def __init__(self, piece: np.ndarray):
        self.sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_LETTERS[piece] * self.up[: len(piece)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        x = (self.sums[end] - self.sums[start]) * self.down[start] + (end - start).astype(np.uint64)
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return x ^ (x >> np.uint64(29))


def stretches(piece: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """First window start, gram hash, content hash and ``sides`` of each stretch.

    A window holds either ``half`` bytes left of the gram or nearly as many right
    of it. ``sides`` packs four 16-bit numbers into one, since there are many
    stretches: how many windows are of the first and of the second kind, and a
    short hash of the bytes that all windows of each kind hold.
    """
    hashes = Hashes(piece)
    at = np.arange(len(piece) - _GRAM + 1)
    grams = hashes.of(at, at + _GRAM)
    least, width, need = (grams & ~_PLACE) | at.astype(np.uint64), 1, length - _GRAM + 1
    while 2 * width <= need:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < need:
        least = np.minimum(least[: len(least) - (need - width)], least[need - width :])
    chosen = (least & _PLACE).astype(np.int64)
    first = np.flatnonzero(np.append(True, chosen[1:] != chosen[:-1]))
    end, gram, half = np.append(first[1:], len(chosen)), chosen[first], need // 2
    n_left = np.clip(gram - half + 1 - first, 0, end - first)
    left = hashes.of(np.maximum(gram - half, 0), gram + _GRAM)
    right = hashes.of(gram, np.minimum(gram + _GRAM + need - half, len(piece)))
    sides = np.stack([n_left, end - first - n_left, left & _SHORT, right & _SHORT], 1).astype("<u2").view("<i8")[:, 0]
    return first, grams[gram], hashes.of(first, end - 1 + length), sides


def _pieces(text: bytes, length: int) -> Iterator[tuple[int, np.ndarray]]:
    data = np.frombuffer(text, np.uint8)
    for at in range(0, len(data) - length + 1, _PIECE):
        yield at, data[at : at + _PIECE + length - 1]


def _table(names: str, columns: list[np.ndarray | pa.Array]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names.split())


def _joined(parts: list[np.ndarray], kind: type) -> np.ndarray:
    return np.concatenate(parts).astype(kind) if parts else np.array([], kind)


def _sampled(rows: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for begin in range(0, whole.num_rows, 200):
                batch = whole.slice(begin, 200)
                which, found = [], [[], [], [], []]
                for i, text in enumerate(batch.column("text")):
                    for at, piece in _pieces(text.as_py(), length):
                        first, gram, content, sides = stretches(piece, length)
                        which.append(np.full(len(first), i))
                        for out, x in zip(found, (first + at, gram.view(np.int64), content.view(np.int64), sides)):
                            out.append(x)
                i = pa.array(_joined(which, np.int64))
                yield _table("doc_id version first gram content sides", [
                    batch.column("doc_id").take(i), batch.column("version").take(i),
                    *(_joined(x, np.int64) for x in found)])

    return rows.mapInArrow(run, "doc_id long, version long, first long, gram long, content long, sides long")


def _side(number: int) -> Column:
    """One of the four numbers in ``sides``."""
    return F.shiftrightunsigned("sides", 16 * number).bitwiseAND(0xFFFF)


def _shared_sides(unclear: DataFrame) -> DataFrame:
    """The windows of each stretch on sides whose bytes another stretch with the same gram has too."""
    middle = F.col("first") + _side(0)
    sides = F.array(
        F.struct(F.lit("left").alias("side"), _side(2).alias("bytes"), F.col("first"), (middle - 1).alias("last")),
        F.struct(F.lit("right").alias("side"), _side(3).alias("bytes"), middle.alias("first"), F.col("last")))
    return (
        unclear.select("doc_id", "version", "gram", F.explode(sides).alias("s")).select("doc_id", "version", "gram", "s.*")
        .where("first <= last")
        .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("gram", "side", "bytes"))).where("n > 1"))


def _single_windows(rows: DataFrame, length: int) -> DataFrame:
    """The hash of every window in the ``ranges`` of each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for i in range(whole.num_rows):
                ranges = whole.column("ranges")[i].values
                first, last = (ranges.field(k).to_numpy() for k in (0, 1))
                wanted = np.unique(np.concatenate([np.arange(a, b + 1) for a, b in zip(first, last)]))
                for at, piece in _pieces(whole.column("text")[i].as_py(), length):
                    own = wanted[(wanted >= at) & (wanted < at + _PIECE)] - at
                    n = np.zeros(len(own), np.int64)
                    yield _table("doc_id version first content", [
                        whole.column("doc_id").take(pa.array(n + i)), whole.column("version").take(pa.array(n + i)),
                        own + at, Hashes(piece).of(own, own + length).view(np.int64)])

    return rows.mapInArrow(run, "doc_id long, version long, first long, content long")


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remaining bytes of every text, with what was removed.

    Removes each byte that lies in a ``length``-byte passage which also starts
    earlier: in a text with a smaller ``doc_id``, or earlier in the same text. All
    passages are judged on the input. Returns ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` and the bytes ``kept`` for every row. NULL counts as empty.
    Identical rows with one ``doc_id`` are one text and keep the same bytes.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("version"), text.cast("binary").alias("text"))
    place = F.struct("doc_id", "version", "first")
    same_gram, same_content = Window.partitionBy("gram"), Window.partitionBy("gram", "content")
    last = F.col("first") + _side(0) + _side(1) - 1
    compared = (
        _sampled(rows.where(F.length("text") >= length), length)
        .withColumn("earliest", F.min(place).over(same_content))
        .withColumn("differ", F.min("content").over(same_gram) != F.max("content").over(same_gram))
        .withColumn("again", place > F.col("earliest")))
    compared = stored(compared.where("again or differ").select(
        "doc_id", "version", "first", last.alias("last"), "again",
        *(F.when(~F.col("again"), F.col(c)).alias(c) for c in ("gram", "sides"))), "stretches")
    ranges = F.collect_list(F.struct("first", "last")).alias("ranges")
    keys = ["doc_id", "version"]
    unclear = _shared_sides(compared.where("not again")).groupBy(*keys).agg(ranges)
    windows = _single_windows(rows.join(unclear, keys), length)
    repeated = windows.withColumn("earliest", F.min(place).over(Window.partitionBy("content"))).where(
        place > F.col("earliest"))
    found = stored(
        compared.where("again").select(*keys, "first", "last").union(repeated.select(*keys, "first", F.col("first").alias("last")))
        .groupBy(*keys).agg(ranges), "repeats")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for begin in range(0, whole.num_rows, 200):
                batch = whole.slice(begin, 200)
                out = []
                for text, spans in zip(batch.column("text"), batch.column("ranges"), strict=True):
                    data = np.frombuffer(text.as_py(), np.uint8)
                    if not spans.is_valid:
                        out.append((len(data), 0, 0, text.as_py()))
                        continue
                    edges = np.zeros(len(data) + 1, np.int64)
                    np.add.at(edges, spans.values.field(0).to_numpy(), 1)
                    np.add.at(edges, spans.values.field(1).to_numpy() + length, -1)
                    gone = np.cumsum(edges)[:-1] > 0
                    runs = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                    out.append((len(data), int(gone.sum()), runs, data[~gone].tobytes()))
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds))],
                    names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = rows.join(found.withColumnRenamed("doc_id", "found_id").withColumnRenamed("version", "found_version"),
                       F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("version") == F.col("found_version")), "left")
    return joined.select("doc_id", "text", "ranges").mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def deduplicated_passages(spark: SparkSession, location: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes that occurred before."""
    found = without_repeats(documents(spark, location))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
