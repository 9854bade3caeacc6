"""A Merkle manifest of a document table: one digest that vouches for every row.

Rows are leaves. Within each source, in the order of ``doc_id``, runs of 16
digests are hashed into one until a single digest is left, and the digests of
the sources are hashed into the root in the same way. The digests beside a
document's path to the root prove that the document belongs to the data set.

A tree is built one pass at a time. Each aligned block of 256 nodes keeps its
level as one string of hexadecimal digests, of which fixed-width substrings are
hashed into parents, twice; the block's digest is a node of the next pass. Going
back down, the substrings on both sides of a node are its siblings. No block
depends on the size of a source, and no step needs a source in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.tables import stored

FAN = 16
BLOCK = FAN * FAN
_DIGEST = 64
_LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
_PATH = "array<struct<before:string,after:string>>"


def digest(text: Column) -> Column:
    """SHA-256 in lower-case hexadecimal."""
    return F.sha2(text, 256)


def leaf_digest(columns: list[Column]) -> Column:
    """Digest of a row: each value with its UTF-8 byte count before it, ``-`` for NULL."""
    parts = []
    for column in columns:
        value = column.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return digest(F.concat(*parts))


def numbered(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """Add ``place`` (from 0 within ``group``) and ``size`` (rows of the group), in the given order.

    Rows are dealt out by range, so that a group of any size is spread over
    many tasks, and numbered within each task. What comes before a task's rows
    of a group is summed over one row for each task and group. NULL is a group of
    its own; rows that tie in the order have any order among them.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc_nulls_first() for c in (group, *order)]
    dealt = stored(
        rows.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
        .withColumn("spot", F.monotonically_increasing_id()), "numbered")
    task = F.shiftright("spot", 33)
    runs = dealt.groupBy(F.col(group).alias("group_"), task.alias("task_")).agg(
        F.min("spot").alias("first_"), F.count("*").alias("n_"))
    whole = Window.partitionBy("group_")
    up_to = F.sum("n_").over(whole.orderBy("task_"))
    starts = runs.select(
        "group_", "task_", (up_to - F.col("n_") - F.col("first_")).alias("shift_"), F.sum("n_").over(whole).alias("size"))
    return dealt.join(starts, F.col(group).eqNullSafe(F.col("group_")) & (task == F.col("task_"))).select(
        *rows.columns, (F.col("spot") + F.col("shift_")).alias("place"), "size")


def _hashed_runs(level: Column) -> Column:
    """The next level of a block: the digest of every 16 consecutive digests, as one string."""
    width = FAN * _DIGEST
    starts = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / width).cast("int"))
    return F.array_join(F.transform(starts, lambda i: digest(F.substring(level, i * width + 1, F.lit(width)))), "")


def _siblings(level: Column, at: Column) -> Column:
    """The digests before and after node ``at`` within its run of 16."""
    start = (at - at % FAN) * _DIGEST
    own = at * _DIGEST
    return F.struct(
        F.substring(level, start + 1, own - start).alias("before"),
        F.substring(level, own + _DIGEST + 1, start + (FAN - 1) * _DIGEST - own).alias("after"))


def _blocks(nodes: DataFrame, group: str) -> DataFrame:
    """Blocks of 256 consecutive nodes with their levels and ``top`` digest.

    ``nodes`` has ``group``, ``place``, ``size`` and ``digest``. ``low`` is the
    string of the nodes, ``high`` that of their parents, or "" where the group
    ends below that level.
    """
    block = F.floor(F.col("place") / BLOCK).cast("long").alias("block")
    rows = nodes.groupBy(group, block).agg(
        F.first("size").alias("size"), F.array_sort(F.collect_list(F.struct("place", "digest"))).alias("nodes"))
    level = rows.select(group, "block", "size", F.array_join("nodes.digest", "").alias("low"))
    level = level.withColumn("high", F.when(F.col("size") > 1, _hashed_runs(F.col("low"))).otherwise(""))
    top = F.when(F.col("size") == 1, F.col("low")).when(F.col("size") <= FAN, F.col("high")).otherwise(digest(F.col("high")))
    return level.withColumn("top", top)


def _path_in_block(at: Column, size: Column, low: Column, high: Column) -> Column:
    """Siblings of a block's node ``at`` and of its parent, leaving out levels that the group doesn't reach."""
    levels = F.array(_siblings(low, at), _siblings(high, F.floor(at / FAN).cast("int")))
    return F.slice(levels, 1, F.when(size == 1, 0).when(size <= FAN, 1).otherwise(2))


def tree_paths(nodes: DataFrame, group: str) -> DataFrame:
    """Digest and path of every block of 256 nodes, in a tree for each ``group``.

    Takes ``group``, ``place``, ``size`` and ``digest``. Returns for each block
    its ``low`` and ``high`` levels, the ``path`` from the block's digest to the
    top (its siblings level by level) and ``top``, the digest of the whole tree.
    """
    passes = []
    while True:
        blocks = stored(_blocks(nodes, group), "tree-blocks")
        passes.append(blocks)
        if blocks.where(F.col("size") > BLOCK).isEmpty():
            break
        nodes = blocks.select(
            group, F.col("block").alias("place"), F.ceil(F.col("size") / BLOCK).alias("size"), F.col("top").alias("digest"))
    found = passes.pop().withColumn("path", F.array().cast(_PATH))
    while passes:
        above = found.select(
            F.col(group).alias("group_"), F.col("block").alias("above_"), F.col("size").alias("size_"),
            F.col("low").alias("low_"), F.col("high").alias("high_"), F.col("path").alias("path_"), F.col("top").alias("top_"))
        below = passes.pop().drop("top")
        at = (F.col("block") % BLOCK).cast("int")
        path = F.concat(_path_in_block(at, F.col("size_"), F.col("low_"), F.col("high_")), F.col("path_"))
        found = stored(
            below.join(above, F.col(group).eqNullSafe(F.col("group_")) & (F.floor(F.col("block") / BLOCK) == F.col("above_")))
            .select(*below.columns, F.col("top_").alias("top"), path.alias("path")), "tree-paths")
    return found


def node_paths(nodes: DataFrame, blocks: DataFrame, group: str) -> DataFrame:
    """Every node's columns with its whole ``path`` and the ``top`` of its tree."""
    own = blocks.select(
        F.col(group).alias("group_"), F.col("block").alias("block_"), "low", "high", F.col("path").alias("path_"), "top")
    at = (F.col("place") % BLOCK).cast("int")
    path = F.concat(_path_in_block(at, F.col("size"), F.col("low"), F.col("high")), F.col("path_"))
    joined = nodes.join(own, F.col(group).eqNullSafe(F.col("group_")) & (F.floor(F.col("place") / BLOCK) == F.col("block_")))
    return joined.select(*nodes.columns, path.alias("path"), "top")


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the siblings on its path give."""
    return F.aggregate(path, leaf, lambda node, beside: digest(F.concat(beside["before"], node, beside["after"])))


def proof_text(path: Column) -> Column:
    """All siblings of a path, level by level and from left to right."""
    return F.array_join(F.transform(path, lambda beside: F.concat(beside["before"], beside["after"])), "")


def manifest(leaves: DataFrame) -> DataFrame:
    """The leaves with ``subroot``, ``root`` and their ``path`` to the root.

    Takes ``doc_id``, ``source`` and ``leaf``, besides any other columns. Rows that
    repeat a ``doc_id`` within a source are ordered by their leaf; rows without an
    id come first, and so does the group without a source. An empty table has no
    root and gives no rows.
    """
    nodes = stored(numbered(leaves, "source", "doc_id", "leaf").withColumn("digest", F.col("leaf")), "leaves")
    blocks = tree_paths(nodes.select("source", "place", "size", "digest"), "source")
    subroots = blocks.where("block = 0").select(F.lit("all").alias("tree"), "source", F.col("top").alias("digest"))
    ranked = stored(numbered(subroots, "tree", "source"), "subroots")
    upper = node_paths(ranked, tree_paths(ranked.select("tree", "place", "size", "digest"), "tree"), "tree")
    tops = upper.select(F.col("source").alias("source_"), F.col("path").alias("upper_"), F.col("top").alias("root"))
    whole = blocks.join(tops, F.col("source").eqNullSafe(F.col("source_"))).select(
        "source", "block", "low", "high", F.struct("root", F.col("top").alias("subroot")).alias("top"),
        F.concat("path", "upper_").alias("path"))
    return node_paths(nodes, whole, "source").select(*leaves.columns, "top.subroot", "top.root", "path")


def row_leaves(docs: DataFrame, received: str | None = None) -> DataFrame:
    """``doc_id``, ``source`` and the ``leaf`` of each document; ``received_leaf`` if another text was received.

    Column ``received`` holds the text as a reader got it. Where it equals the
    text, ``received_leaf`` is NULL.
    """
    columns = [F.col(c) for c in _LEAF_COLUMNS]
    changed = F.lit(None).cast("string")
    if received is not None:
        other = [F.col(received) if c == "text" else F.col(c) for c in _LEAF_COLUMNS]
        changed = F.when(~F.col(received).eqNullSafe(F.col("text")), leaf_digest(other))
    return docs.select("doc_id", "source", leaf_digest(columns).alias("leaf"), changed.alias("received_leaf"))


def verified_documents(docs: DataFrame, received: str | None = None) -> DataFrame:
    """Proof of every document, and whether the row as received leads to the root.

    Returns ``doc_id``, ``leaf``, ``subroot``, ``root``, the digest of the proof's
    siblings, the ``folded_root`` that the received row and these siblings give,
    and ``verified``, true if both roots are equal.
    """
    proven = manifest(stored(row_leaves(docs, received), "row-leaves"))
    root = folded(F.coalesce("received_leaf", "leaf"), F.col("path"))
    return proven.select(
        "doc_id", "leaf", "subroot", "root", digest(proof_text(F.col("path"))).alias("proof_sha256"),
        root.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
