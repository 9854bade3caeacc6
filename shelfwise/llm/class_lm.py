"""Text probabilities from a class-based bigram model.

Exchange clustering puts the most frequent words into classes, moving one word
at a time to the class that raises the likelihood of the word pairs most. Every
other word joins the class whose neighbours are most like its own; words that
never stand beside a frequent one share one more class with unseen words. A
word's probability is that of its class after the class before, times that of
the word within its class. Counts and classes cover the whole training corpus
and are joined to the documents; only the frequent words, bounded in number,
are broadcast.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import compress, count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.tables import documents, stored

CLASSES = 32
# Words placed by the exchange, and frequent words known to every task.
CLUSTERED_WORDS = 1000
FREQUENT_WORDS = 200_000
END = b"\n"
# Stands in a text's classes for a word that is still to be joined.
_OPEN = 255
_HELD_COUNTS = 300_000
_HELD_NEIGHBOURS = 4_000_000
_NEIGHBOUR = np.dtype([("code", "u1"), ("n", "<u4")])


def _token_runs(texts: pa.Array) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Tokens of up to 500 texts at a time, one text after the other, and how many each text has.

    Tokens are lower-cased (A-Z) words between blanks, then the end of the text.
    """
    for at in range(0, len(texts), 500):
        tokens, sizes = [], []
        for text in texts.slice(at, 500).to_pylist():
            found = text.lower().split() if text else []
            found.append(END)
            tokens += found
            sizes.append(len(found))
        yield tokens, np.array(sizes)


def _numbers(tokens: list[bytes], known: dict[bytes, int], other: int) -> np.ndarray:
    return np.fromiter(map(known.get, tokens, repeat(other)), np.int64, len(tokens))


def _binaries(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Binary values of the given sizes in bytes that follow each other in ``data``."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(data.tobytes())])


def _sums(rows: np.ndarray, values: np.ndarray, n: int) -> pa.Array:
    return pa.array(np.bincount(rows, values, n), pa.float64())


def _texts(rows: DataFrame) -> DataFrame:
    return rows.select(F.col("text").cast("binary").alias("text"))


def _word_counts(rows: DataFrame) -> DataFrame:
    """How often each token occurs in the texts; tasks add up before the shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def flush() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays(
                [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], names=["key", "n"])
            counts.clear()
            return out

        for batch in batches:
            for tokens, _ in _token_runs(batch.column(0)):
                counts.update(tokens)
                if len(counts) > _HELD_COUNTS:
                    yield flush()
        yield flush()

    return _texts(rows).mapInArrow(run, "key binary, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _pair_counts(rows: DataFrame, clustered: dict[bytes, int]) -> np.ndarray:
    """How often each clustered word stands before each other one; the last number is all other words."""
    names, width = rows.sparkSession.sparkContext.broadcast(clustered), len(clustered) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(width * width, np.int64)
        for batch in batches:
            for tokens, _ in _token_runs(batch.column(0)):
                # The end of each text also stands before the next one.
                ids = _numbers([END, *tokens], names.value, width - 1)
                counts += np.bincount(ids[:-1] * width + ids[1:], minlength=width * width)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], names=["key", "n"])

    counted = _texts(rows).mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    return _square(counted.toArrow(), width)  # bounded by the clustered words


def _square(counted: pa.Table, width: int) -> np.ndarray:
    pairs = np.zeros(width * width)
    pairs[counted["key"].to_numpy()] = counted["n"].to_numpy()
    return pairs.reshape(width, width)


def exchange_classes(pairs: np.ndarray, classes: int, rounds: int = 5) -> np.ndarray:
    """Class of each word from its pair counts (row: first word, column: second).

    Words start in turn by frequency. The likelihood of a clustering is the sum
    of n log n over class pairs minus that over the classes' own counts.
    """
    n = len(pairs)
    place = np.arange(n) % classes
    member = np.eye(classes)[place]
    between = member.T @ pairs @ member

    def gain(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    for _ in range(rounds):
        moved = 0
        for word in range(n):
            after = np.bincount(place, pairs[word], classes)
            before = np.bincount(place, pairs[:, word], classes)
            own, old = pairs[word, word], place[word]
            after[old] -= own
            before[old] -= own
            between[old] -= after
            between[:, old] -= before
            between[old, old] -= own
            rows, columns = between.sum(1), between.sum(0)
            new_rows, new_columns = between + after, between + before[:, None]
            corner = np.diag(between) + after + before + own
            score = (gain(new_rows) - gain(between)).sum(1) + (gain(new_columns) - gain(between)).sum(0)
            diagonal = np.diag(between)
            score += gain(corner) + gain(diagonal) - gain(diagonal + after) - gain(diagonal + before)
            score -= gain(rows + after.sum() + own) - gain(rows) + gain(columns + before.sum() + own) - gain(columns)
            best = int(score.argmax())
            moved += best != old
            place[word] = best
            between[best] += after
            between[:, best] += before
            between[best, best] += own
        if not moved:
            break
    return place


def _other_classes(learned: DataFrame, placed: dict[bytes, int], between: np.ndarray) -> DataFrame:
    """``key`` and ``class`` of words outside ``placed`` that stand beside one of its words."""
    classes = len(between)
    names = learned.sparkSession.sparkContext.broadcast(placed)

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each word with the classes beside it and their counts, packed."""
        numbers: defaultdict = defaultdict(count().__next__)
        held: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            found, n = np.unique(np.concatenate([np.zeros(0, np.int64), *held]), return_counts=True)
            packed = np.empty(len(found), _NEIGHBOUR)
            packed["code"], packed["n"] = found % (2 * classes), n
            sizes = np.bincount(found // (2 * classes), minlength=len(numbers)) * _NEIGHBOUR.itemsize
            out = pa.RecordBatch.from_arrays(
                [pa.array(list(numbers), pa.binary()), _binaries(packed, sizes)], names=["key", "beside"])
            return out.filter(pa.array(sizes > 0))

        for batch in batches:
            for tokens, sizes in _token_runs(batch.column(0)):
                path = _numbers([END, *tokens, END], names.value, -1)
                before, own, after = path[:-2], path[1:-1], path[2:].copy()
                after[np.cumsum(sizes) - 1] = -1  # nothing follows the end of a text
                rare = own < 0
                words = np.fromiter(map(numbers.__getitem__, compress(tokens, rare.tolist())), np.int64, rare.sum())
                for beside, first in ((before[rare], 0), (after[rare], classes)):
                    held.append((words * 2 * classes + first + beside)[beside >= 0])
                if len(numbers) > _HELD_COUNTS or sum(map(len, held)) > _HELD_NEIGHBOURS:
                    yield flush()
                    numbers, held = defaultdict(count().__next__), []
        yield flush()

    # How likely each neighbouring class is before (upper half) and after the words of a class.
    likely = np.log(np.vstack([
        (between + 0.1) / (between.sum(0) + 0.1 * classes), (between.T + 0.1) / (between.sum(1) + 0.1 * classes)]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("beside")
            parts = lists.flatten().to_pylist()
            packed = np.frombuffer(b"".join(parts), _NEIGHBOUR)
            rows = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            rows = np.repeat(rows, np.fromiter(map(len, parts), np.int64, len(parts)) // _NEIGHBOUR.itemsize)
            beside = np.bincount(rows * 2 * classes + packed["code"], packed["n"], len(lists) * 2 * classes)
            best = (beside.reshape(len(lists), 2 * classes) @ likely).argmax(1)
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(best, pa.int32())], names=["key", "class"])

    # Tasks have added up their own words, so these are dealt out before they are gathered.
    return _texts(learned).mapInArrow(neighbours, "key binary, beside binary").repartition("key").groupBy("key").agg(
        F.collect_list("beside").alias("beside")).mapInArrow(run, "key binary, class int")


def _steps(paths: pa.Array, start: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every token of the texts' classes: its text, the class before it and its own."""
    texts = paths.to_pylist()
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    own = np.frombuffer(b"".join(texts), np.uint8).astype(np.int64)
    before = np.roll(own, 1)
    before[np.cumsum(sizes) - sizes] = start
    return np.repeat(np.arange(len(texts)), sizes), before, own


def _transitions(paths: DataFrame, start: int, width: int) -> np.ndarray:
    """How often each class follows each other one in the texts' classes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(width * width, np.int64)
        for batch in batches:
            _, before, own = _steps(batch.column(0), start)
            counts += np.bincount(before * width + own, minlength=width * width)
        yield pa.RecordBatch.from_arrays([pa.array(range(width * width), pa.int64()), pa.array(counts)], names=["key", "n"])

    return _square(
        paths.select("path").mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).toArrow(), width)


def score_texts(docs: DataFrame, training: Column, classes: int = CLASSES) -> DataFrame:
    """Log10 probabilities of every row's text; learns from rows where ``training`` holds.

    Returns ``doc_id``, ``n_tokens`` (with one end for each text), ``n_known``
    (tokens that occur in training texts), ``train_tokens``, ``base_score`` (add-one
    single-word model) and ``score`` (class model). NULL and empty texts consist of
    the end alone.
    """
    spark = docs.sparkSession
    learned = docs.where(training)
    counts = stored(_word_counts(learned), "word-counts")
    size = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v"),
                      F.count(F.when(F.col("n") == 1, 1)).alias("once")).first()
    top = counts.orderBy(F.desc("n"), "key").limit(CLUSTERED_WORDS).toArrow()
    clustered = {w: i for i, w in enumerate(top["key"].to_pylist())}
    pairs = _pair_counts(learned, clustered)
    place = exchange_classes(pairs[:-1, :-1], classes)
    member = np.eye(classes)[place]
    placed = {w: int(place[i]) for w, i in clustered.items()}
    assigned = _other_classes(learned, placed, member.T @ pairs[:-1, :-1] @ member).union(
        spark.createDataFrame(list(placed.items()), "key binary, class int"))
    words = stored(counts.join(assigned, "key", "left").select(
        "key", "n", F.coalesce("class", F.lit(classes)).alias("class")), "word-classes")
    total = np.zeros(classes + 1)
    for r in words.groupBy("class").agg(F.sum("n").alias("n")).collect():  # a row for each class
        total[r["class"]] = r["n"]
    top = words.orderBy(F.desc("n"), "key").limit(FREQUENT_WORDS).toArrow()
    numbers = {word: i for i, word in enumerate(top["key"].to_pylist())}
    frequent_n, frequent_class = (top[x].to_numpy() for x in ("n", "class"))
    n_all, v_all, once = size["n"], size["v"], size["once"] + 1
    base_room = math.log10(n_all + v_all + 1)
    # Unseen words take as much room as words seen once, in the class of words without known neighbours.
    unseen = once / (total[classes] + once)

    def logs(n: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log10 probabilities of words in the single-word model, and within their classes."""
        seen = np.where(kinds == classes, 1 - unseen, 1) * n / np.maximum(total[kinds], 1)
        return np.log10(n + 1) - base_room, np.log10(np.where(n > 0, seen, unseen / (v_all + 1)))

    # The last place is for words that are still to be joined.
    frequent = spark.sparkContext.broadcast((
        numbers, np.append(frequent_class, _OPEN).astype(np.uint8), *(np.append(x, 0) for x in logs(frequent_n, frequent_class))))

    def first_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, kinds, base, within = frequent.value
        for batch in batches:
            at = 0
            for tokens, sizes in _token_runs(batch.column("text")):
                ids, texts = _numbers(tokens, known, len(known)), np.repeat(np.arange(len(sizes)), sizes)
                rare = ids == len(known)
                n_rare = np.bincount(texts[rare], minlength=len(sizes))
                ends = pa.array(np.concatenate([[0], np.cumsum(n_rare)]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(x).slice(at, len(sizes)) for x in ("row", "doc_id", "learned")),
                     _binaries(kinds[ids], sizes), pa.array(sizes - n_rare), _sums(texts, base[ids], len(sizes)),
                     _sums(texts, within[ids], len(sizes)),
                     pa.ListArray.from_arrays(ends, pa.array(list(compress(tokens, rare.tolist())), pa.binary()))],
                    names=["row", "doc_id", "learned", "path", "n_known", "base_score", "within", "rare"])
                at += len(sizes)

    def all_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, rare, paths = batch.column("found").flatten(), batch.column("rare"), batch.column("path").to_pylist()
            known = {word: i for i, word in enumerate(found.field("key").to_pylist())}
            places = _numbers(rare.flatten().to_pylist(), known, len(found))
            n, kinds = (np.append(found.field(x).to_numpy(), other)[places] for x, other in (("n", 0), ("class", classes)))
            texts = np.repeat(np.arange(len(paths)), rare.value_lengths().to_numpy())
            ids = np.frombuffer(b"".join(paths), np.uint8).copy()
            ids[ids == _OPEN] = kinds
            base, within = (
                pa.array(batch.column(x).to_numpy() + np.bincount(texts, more, len(paths)))
                for x, more in zip(("base_score", "within"), logs(n, kinds), strict=True))
            n_known = batch.column("n_known").to_numpy() + np.bincount(texts[n > 0], minlength=len(paths))
            sizes = np.fromiter(map(len, paths), np.int64, len(paths))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("learned"), _binaries(ids, sizes), pa.array(n_known), base, within],
                names=["doc_id", "learned", "path", "n_known", "base_score", "within"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    fields = "path binary, n_known long, base_score double, within double"
    parts = stored(
        docs.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                    F.coalesce(training, F.lit(False)).alias("learned"), F.col("text").cast("binary").alias("text"))
        .mapInArrow(first_classes, f"row long, doc_id {id_type}, learned boolean, {fields}, rare array<binary>"), "text-words")
    looked_up = parts.select("row", F.explode(F.array_distinct("rare")).alias("key")).join(words, "key").groupBy("row").agg(
        F.collect_list(F.struct("key", "n", "class")).alias("found"))
    paths = stored(
        parts.join(looked_up, "row", "left").mapInArrow(all_classes, f"doc_id {id_type}, learned boolean, {fields}"),
        "text-classes")
    start = int(frequent_class[numbers[END]]) if END in numbers else classes
    between = _transitions(paths.where("learned"), start, classes + 1)
    rate, rows, columns = once / (n_all + 1), between.sum(1), between.sum(0)
    between[:, classes] += rate * rows
    between[classes] += rate * columns
    share = (between.sum(0) + 0.1) / (between.sum() + 0.1 * (classes + 1))
    after = np.log10((between + 50 * share) / (between.sum(1, keepdims=True) + 50))

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, before, own = _steps(batch.column("path"), start)
            n = batch.num_rows
            score = np.bincount(texts, after[before, own], n) + batch.column("within").to_numpy()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.bincount(texts, minlength=n)), batch.column("n_known"),
                 pa.array(np.full(n, n_all)), batch.column("base_score"), pa.array(score)],
                names=["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return paths.mapInArrow(
        scores, f"doc_id {id_type}, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def is_held_out() -> Column:
    """Documents that the model does not learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))


def document_probabilities(spark: SparkSession, location: str) -> DataFrame:
    """Log10 probability of every document under the class model and a single-word model."""
    return score_texts(documents(spark, location), ~is_held_out()).withColumn("held_out", is_held_out())
