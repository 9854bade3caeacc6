"""Incremental loading: change overlay, high-water-mark filter and keyed upsert.

Parquet offers no ``MERGE``, so an upsert is expressed as joins and a union
that Spark plans like any other query: with a small batch the joins become
broadcast joins and the stored table is read once without a shuffle; with a
large batch they fall back to sort-merge joins on the key.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.calendar import ntz_literal
from shelfwise.operators.facts import FACT_ITEM_COLUMNS
from shelfwise.functions.rows import ambiguous_keys, one_row_per_key, row_hash

# The mark of a table that holds no rows yet.
MARK_FLOOR = _dt.datetime(1900, 1, 1)


def read_times(feed: DataFrame, read_at: str = "extracted_at") -> list[_dt.datetime]:
    """The distinct extraction times of a feed or archive, oldest first.

    These are a schedule (one value per extract, not per row), small
    enough to drive one run each from the driver.
    """
    rows = feed.select(read_at).distinct().collect()
    return sorted(r[0] for r in rows if r[0] is not None)


def latest_reads(changes: DataFrame, key: str = "id", read_at: str = "extracted_at") -> DataFrame:
    """The latest read of each key in a change feed, one row per key.

    The maximum of ``struct(read_at, ...)`` per key picks the row of the
    newest extract in a single aggregate with map-side partial combining,
    so a key read many times never gathers its rows in one place. Exact
    repeats within an extract collapse into one row.
    """
    others = [c for c in changes.columns if c not in (key, read_at)]
    newest = F.max(F.struct(F.col(read_at), *[F.col(c) for c in others])).alias("_r")
    return changes.groupBy(key).agg(newest).select(key, *[F.col("_r")[c].alias(c) for c in [read_at, *others]])


def overlay_changes(
    base: DataFrame,
    changes: DataFrame,
    key: str = "id",
    read_at: str = "extracted_at",
    up_to: _dt.datetime | None = None,
) -> DataFrame:
    """Current state of a source after its change feed (optionally up to a time).

    For every key in the feed, its latest read replaces all of its base rows
    (repeats and second versions included); other keys keep their base rows
    untouched and new keys are added. Nothing is deleted. Base rows only meet
    the keys of the feed, which Spark can broadcast long before whole reads.
    """
    feed = changes if up_to is None else changes.where(F.col(read_at) <= ntz_literal(up_to))
    latest = latest_reads(feed, key, read_at).drop(read_at)
    untouched = base.join(feed.select(key), key, "left_anti")
    return untouched.unionByName(latest.select(*base.columns)).select(*base.columns)


def row_digests(source: DataFrame, key: str = "id") -> DataFrame:
    """The key and a 64-bit digest of every row, from which :func:`changed_keys` tells two source states apart.

    Rows stay where they are read. NULLs count as values of their columns.
    """
    return source.select(key, row_hash([c for c in source.columns if c != key]).alias("digest"))


def changed_keys(now: DataFrame, before: DataFrame, key: str = "id") -> DataFrame:
    """Keys whose rows are new, changed or gone, from the digests of two source states.

    A key's rows are compared as a multiset, in one shuffle of keys and digests.
    These are added up in two halves, which can't overflow, and cancel out if
    both states hold the same rows.
    """

    def side(state: DataFrame, sign: int) -> DataFrame:
        halves = F.shiftright("digest", 32), F.col("digest").bitwiseAND(F.lit(0xFFFFFFFF))
        return state.select(key, *((half * F.lit(sign)).alias(name) for half, name in zip(halves, ("high", "low"), strict=True)))

    sums = side(now, 1).unionByName(side(before, -1)).groupBy(key).agg(F.sum("high").alias("high"), F.sum("low").alias("low"))
    return sums.where("high <> 0 OR low <> 0").select(key)


def high_water_mark(target: DataFrame, ts_col: str) -> Column:
    """The greatest ``ts_col`` of the target as a scalar subquery, or 1900-01-01."""
    floor = ntz_literal(MARK_FLOOR).cast(target.schema[ts_col].dataType)
    return target.select(F.coalesce(F.max(ts_col), floor).alias("mark")).scalar()


def newer_than(
    source: DataFrame, target: DataFrame, ts_col: str, mark: _dt.datetime | None = None
) -> DataFrame:
    """Source rows strictly newer than the target's newest row.

    Rows tied with the mark, older rows and NULL times are left out. Given a
    known ``mark`` the bound is a literal, which Parquet can use to skip row
    groups; otherwise it is a scalar subquery over the target.
    """
    bound = (
        ntz_literal(mark).cast(source.schema[ts_col].dataType)
        if mark is not None
        else high_water_mark(target, ts_col)
    )
    return source.where(F.col(ts_col) > bound)


def batch_key_check(batch: DataFrame, key: str) -> DataFrame:
    """Keys of a batch that carry two or more different rows."""
    return ambiguous_keys(batch, [key]).select(key, "distinct_rows", "total_rows")


def upsert(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Replace target rows whose key is in the batch; insert the rest; delete nothing.

    The batch is reduced to its distinct rows, and a key holding two
    different batch rows makes the query fail instead of choosing one.
    Every target row with a batch key becomes that batch row (a key held by
    two target rows leaves two identical rows); each batch row whose key is
    in no target row is added once.

    Whole target rows only meet the keys of the batch. With a small batch these
    are broadcast, so the stored table streams through without a shuffle; only
    a large batch makes it a sort-merge join on the key.
    """
    keys = batch.select(key).where(F.col(key).isNotNull())
    held = target.select(key).join(keys, key, "left_semi").groupBy(key).agg(F.count(F.lit(1)).alias("copies"))
    untouched = target.join(keys, key, "left_anti").select(*target.columns)
    return untouched.unionByName(upserted_rows(batch.select(*target.columns), held, key))


def upserted_rows(batch: DataFrame, held: DataFrame, key: str) -> DataFrame:
    """The rows that a batch leaves in a target: one for each row it replaces, or one for a new key.

    ``held`` gives the number of target rows (``copies``) of the batch keys that the target has.
    """
    rows = one_row_per_key(batch, [key], "upsert batch").join(held, key, "left")
    times = F.array_repeat(F.lit(True), F.coalesce("copies", F.lit(1)).cast("int"))
    return rows.select(*batch.columns, F.explode(times).alias("_copy")).drop("_copy")


def load_item_fact(
    priced: DataFrame,
    previous: DataFrame | None = None,
    full_refresh: bool = False,
    key: str = "order_item_key",
    ts_col: str = "item_created_at",
) -> DataFrame:
    """The next item fact from priced items and the previous fact, as one plan.

    Without a previous fact, or on a full refresh, every row is taken with no
    time filter. Otherwise the distinct rows created strictly after the
    previous fact's newest row are upserted into it by key.
    """
    fact = priced.select(*FACT_ITEM_COLUMNS)
    if previous is None or full_refresh:
        return fact
    return upsert(previous, newer_than(fact, previous, ts_col).distinct(), key)

