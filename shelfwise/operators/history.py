"""Type-2 history of a dimension (slowly changing dimension, SCD-2).

The stored history is an append-only log of versions: each run appends the
versions it opens and never rewrites earlier ones. A version is closed by the
next version of the same key, so ``valid_to`` is the ``valid_from`` of the
following version (half-open intervals, NULL for the open one). Closing a
version therefore needs no update of stored rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.calendar import ntz_literal
from shelfwise.functions.rows import null_safe_differs, one_row_per_key

VERSION_COLUMNS = ["scd_id", "updated_at", "valid_from"]


def scd_id(key: Column, valid_from: Column) -> Column:
    """Text id of a version: a hash of its key and start time, to the microsecond.

    The start time is written out by a cast, which no time zone shifts.
    """
    text = valid_from.cast("string")
    stamp = F.rpad(F.concat(text, F.when(text.contains("."), "").otherwise(".")), 26, "0")
    return F.md5(F.concat_ws("|", key.cast("string"), stamp))


def open_versions(log: DataFrame, key: str, tracked: list[str]) -> DataFrame:
    """The newest version of every key: its open version."""
    newest = F.max(F.struct("valid_from", *tracked)).alias("_v")
    return log.groupBy(key).agg(newest).select(
        key, *[F.col("_v")[c].alias(c) for c in ["valid_from", *tracked]]
    )


def compare_with_current(
    opened: DataFrame, current: DataFrame, key: str, check: list[str]
) -> DataFrame:
    """Classify every key of either side: new, changed, unchanged or missing."""
    o = opened.select(key, *[F.col(c).alias(f"_o_{c}") for c in check]).withColumn("_o", F.lit(True))
    c = current.select(key, *[F.col(k).alias(f"_c_{k}") for k in check]).withColumn("_c", F.lit(True))
    both = o.join(c, key, "full")
    differs = null_safe_differs([F.col(f"_o_{k}") for k in check], [F.col(f"_c_{k}") for k in check])
    state = (
        F.when(F.col("_o").isNull(), F.lit("new"))
        .when(F.col("_c").isNull(), F.lit("missing"))
        .when(differs, F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )
    return both.select(key, state.alias("state"))


def new_versions(
    opened: DataFrame | None,
    current: DataFrame,
    key: str,
    tracked: list[str],
    check: list[str],
    as_of: _dt.datetime,
) -> DataFrame:
    """Versions a run opens at ``as_of``; ``current`` holds one row per key.

    A key absent from the history opens its first version. A key whose
    checked columns differ from its open version (NULL against a value
    differs, two NULLs do not) opens a new version with all current values,
    which closes the old one. A change in unchecked columns alone opens
    nothing, so the open version keeps its old values; keys missing from
    the current input stay open.
    """
    t = ntz_literal(as_of)
    if opened is None:
        fresh = current
    else:
        states = compare_with_current(opened, current, key, check).where(
            F.col("state").isin("new", "changed")
        )
        fresh = current.join(states.select(key), key, "left_semi")
    return fresh.select(
        key,
        *tracked,
        scd_id(F.col(key), t).alias("scd_id"),
        t.alias("updated_at"),
        t.alias("valid_from"),
    )


def with_valid_to(log: DataFrame, key: str) -> DataFrame:
    """The history with each version closed where the next one of its key begins.

    The window partitions by key; a key has only as many versions as there
    were runs that changed it.
    """
    nxt = F.lead("valid_from").over(Window.partitionBy(key).orderBy("valid_from"))
    return log.withColumn("valid_to", nxt)


def valid_at(history: DataFrame, when: _dt.datetime) -> DataFrame:
    """Versions valid at a point in time (``valid_from <= t < valid_to``)."""
    t = ntz_literal(when)
    return history.where(
        (F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t))
    )


def scd2_snapshot(
    history: DataFrame | None,
    current: DataFrame,
    key: str,
    tracked: list[str],
    check: list[str],
    as_of: _dt.datetime,
) -> DataFrame:
    """The history after one snapshot run at ``as_of``, with ``valid_to``.

    ``history`` holds the key, the tracked columns and the version columns
    (``valid_to`` may be present; it is derived again). Closed versions are
    carried over unchanged, open versions close where a new version of
    their key opens, and keys missing from ``current`` stay open.
    """
    current = one_row_per_key(current.select(key, *tracked), [key], "snapshot input")
    log = None if history is None else history.drop("valid_to")
    opened = None if log is None else open_versions(log, key, tracked)
    fresh = new_versions(opened, current, key, tracked, check, as_of)
    combined = fresh if log is None else log.select(*fresh.columns).unionByName(fresh)
    return with_valid_to(combined, key)


PRODUCT_TRACKED = ["product_name", "category", "department", "cost", "retail_price"]
PRODUCT_CHECKED = ["retail_price", "category", "department"]


def snapshot_products(products: DataFrame, history: DataFrame | None, as_of: _dt.datetime) -> DataFrame:
    """One product snapshot run over staged products: price, category and department are checked."""
    current = products.select("product_key", *PRODUCT_TRACKED)
    return scd2_snapshot(history, current, "product_key", PRODUCT_TRACKED, PRODUCT_CHECKED, as_of)
