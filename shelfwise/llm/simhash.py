"""Near-duplicate documents by SimHash fingerprints.

A document's 64-bit fingerprint takes the majority of each bit over the hashes
of its word shingles. Two fingerprints link when few bits differ. To find links
without comparing all pairs, a fingerprint is embedded as the bit counts of 32
two-bit segments. The Manhattan distance of two such count vectors never
exceeds the bit distance, so linked fingerprints lie within that distance on
the grid, and of ``bits + 3`` groups of segments at least three agree in full.
Each choice of three groups is one grid cell to meet in; inside a cell the
count vectors are compared first and the fingerprints last.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.components import connected_components
from shelfwise.llm.tables import documents, stored

_PIECE = 1 << 16
_LOW_BITS = 0x5555555555555555
_TOP = np.uint64(0x5555555555555555)


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash of a text; 0 without words, one shingle for a short text."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    spans = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else iter([words])
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, spans), repeat(42)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, _PIECE):
        piece = hashes[at : at + _PIECE]
        bits = np.unpackbits(piece.view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and signed 64-bit ``bits`` of every row; NULL text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.fromiter(
                (fingerprint(t.as_py(), shingle) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(marks.view(np.int64))], names=["doc_id", "bits"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return rows.mapInArrow(run, "doc_id long, bits long")


def _cells(distance: int) -> list[int]:
    """Bit masks of the grid cells: every choice of three of the segment groups."""
    groups = distance + 3
    masks = [sum(3 << (2 * s) for s in range(g, 32, groups)) for g in range(groups)]
    return [sum(chosen) for chosen in combinations(masks, 3)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _counts_apart(a: np.uint64, b: np.ndarray) -> np.ndarray:
    """Manhattan distance of the segment counts of fingerprints.

    Counts 0, 1 and 2 are written in unary (00, 01, 11), so that the distance
    of two counts is the number of bits in which their codes differ.
    """

    def unary(x):
        high, low = (x >> np.uint64(1)) & _TOP, x & _TOP
        return (high | low) | ((high & low) << np.uint64(1))

    return np.bitwise_count(unary(a) ^ unary(b))


def link_cell(marks: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect the fingerprints of one cell as all its pairs would.

    Walks each component from its first member and compares a member only with
    those not reached yet, so a cell of close copies costs one comparison for
    each copy and yields one link for each.
    """
    left, links = marks, []
    while len(left) > 1:
        first, left = left[0], left[1:]
        queue = [first]
        while queue and len(left):
            at = queue.pop()
            near = _counts_apart(at, left) <= distance
            if near.any():
                near[near] = np.bitwise_count(left[near] ^ at) <= distance
                reached = left[near]
                links.extend((int(first), int(x)) for x in reached)
                queue.extend(reached)
                left = left[~near]
    return links


def fingerprint_links(marks: DataFrame, distance: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that connect distinct fingerprints up to ``distance`` bits apart."""
    cells = F.array(*(
        F.struct(F.lit(i).alias("choice"), F.col("counts").bitwiseAND(F.lit(_signed(m))).alias("cell"))
        for i, m in enumerate(_cells(distance))))
    high = F.shiftrightunsigned("bits", 1).bitwiseAND(F.lit(_LOW_BITS))
    low = F.col("bits").bitwiseAND(F.lit(_LOW_BITS))
    # Packed counts: 01 for one bit of a segment, 10 for both.
    counts = high.bitwiseXOR(low).bitwiseOR(F.shiftleft(high.bitwiseAND(low), 1))
    placed = (
        marks.select("bits").distinct().withColumn("counts", counts)
        .select("bits", F.explode(cells).alias("c")).select("c.choice", "c.cell", "bits"))
    parts = int(marks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_cells = placed.repartition(parts, "choice", "cell").sortWithinPartitions("choice", "cell")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = [np.asarray(batch.column(i)) for i in range(3)]
            if held is not None:
                rows = [np.concatenate(x) for x in zip(held, rows, strict=True)]
            choice, cell, bits = rows
            edge = np.flatnonzero((choice[1:] != choice[:-1]) | (cell[1:] != cell[:-1])) + 1
            last = int(edge[-1]) if len(edge) else 0
            yield _links(bits[:last], edge[:-1] if len(edge) else edge, distance)
            held = [x[last:] for x in rows]
        if held is not None:
            yield _links(held[2], np.array([], np.int64), distance)

    return sorted_cells.mapInArrow(run, "a long, b long")


def _links(bits: np.ndarray, edges: np.ndarray, distance: int) -> pa.RecordBatch:
    bounds = np.concatenate([[0], edges, [len(bits)]]).astype(np.int64)
    found = []
    for i in np.flatnonzero(np.diff(bounds) > 1):
        found += link_cell(bits[bounds[i] : bounds[i + 1]].view(np.uint64), distance)
    pairs = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """Each document's fingerprint and near-duplicate group.

    Returns ``doc_id``, ``bits`` and ``component_id``, the smallest ``doc_id``
    reachable over links, one row for each input row. Texts without words share
    fingerprint 0 and so one group. A group whose ids are all NULL has a NULL
    ``component_id``.
    """
    marks = stored(fingerprints(docs, shingle), "fingerprints")
    first = marks.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(fingerprint_links(marks, distance))
    grouped = first.join(roots, F.col("bits") == F.col("vertex"), "left").select(
        "bits", "first_id", F.coalesce("root", "bits").alias("root"))
    grouped = stored(grouped, "fingerprint-groups")
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    group_of = stored(grouped.join(smallest, "root").select("bits", "component_id"), "components")
    return marks.join(group_of, "bits").select("doc_id", "bits", "component_id")


def one_of_each_group(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """The documents with one row left of each near-duplicate group.

    The row with the smallest ``doc_id`` stays. Exact repeats of that row go as
    well; another text under the same ``doc_id`` stays, as an id alone does not
    make it a copy. Rows without an id stay if one of them is chosen.
    """
    chosen = stored(
        near_duplicates(docs, shingle, distance).where("doc_id <=> component_id").select("doc_id"), "chosen-documents")
    # Joined by plain equality, the texts are already dealt out by id when repeats are dropped.
    named = docs.join(chosen, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    unnamed_chosen = chosen.select(F.bool_or(F.col("doc_id").isNull()).alias("any")).scalar()
    unnamed = docs.where(F.col("doc_id").isNull() & unnamed_chosen).dropDuplicates(["text"])
    return named.union(unnamed)


def simhash_near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Near-duplicate groups of all documents, with fingerprints in hexadecimal."""
    found = near_duplicates(documents(spark, location))
    return found.select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
