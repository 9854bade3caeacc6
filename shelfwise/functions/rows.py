"""Row-level helpers: null-safe comparison and one-row-per-key guards."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_safe_differs(left: list[Column], right: list[Column]) -> Column:
    """True when any pair differs, NULL against a value differing and two NULLs equal."""
    diffs = [~a.eqNullSafe(b) for a, b in zip(left, right, strict=True)]
    return reduce(lambda x, y: x | y, diffs)


def row_hash(columns: list[str], salt: int = 1) -> Column:
    """A 64-bit hash of the given columns in which NULL counts as a value."""
    nulls = F.concat(*(F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns))
    return F.xxhash64(F.lit(salt), nulls, *columns)


def ambiguous_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Non-null keys that carry two or more different rows.

    Output: the key columns, ``distinct_rows`` and ``total_rows``. Exact
    repeats of one row are not ambiguous. One shuffle on all columns with a
    map-side count, then a small one on the key.
    """
    cols = df.columns
    per_row = df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])).groupBy(
        *cols
    ).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_row.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("distinct_rows"), F.sum("_n").alias("total_rows"))
        .where(F.col("distinct_rows") >= 2)
    )


def one_row_per_key(df: DataFrame, keys: list[str], what: str) -> DataFrame:
    """Collapse exact repeats to one row per key, failing on a real conflict.

    Rows with a non-null key are grouped by the key and the smallest and
    largest whole row are kept; when they differ the key holds two different
    rows and the query fails with an error instead of choosing one. This is
    one shuffle with partial aggregation, so a hot key is pre-combined on the
    map side. Rows with a NULL key part cannot be matched by key; their
    distinct rows are passed through.
    """
    cols = df.columns
    others = [c for c in cols if c not in keys]
    key_ok = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    if not others:
        return df.distinct()
    row = F.struct(*[F.col(c) for c in others])
    grouped = df.where(key_ok).groupBy(*keys).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    checked = grouped.select(
        *keys,
        F.when(
            F.col("_lo").eqNullSafe(F.col("_hi")),
            F.col("_lo"),
        )
        .otherwise(F.raise_error(F.lit(f"{what}: a key holds two different rows")))
        .alias("_row"),
    ).select(*keys, *[F.col("_row")[c].alias(c) for c in others])
    nulls = df.where(~key_ok | key_ok.isNull()).distinct()
    return checked.unionByName(nulls).select(*cols)
