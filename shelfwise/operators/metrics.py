"""Revenue metrics with one definition for every combination of dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.ratios import rounded_ratio


def metrics_by_all(rows: DataFrame, dims: list[str]) -> DataFrame:
    """Units, orders, revenue, margin and their ratios for all subsets of ``dims``, with totals.

    ``rows`` are item-fact rows with the dimensions as columns. Returns one row
    for each subset and combination of its values, NULL being a value;
    ``grouped_by`` names the subset, and dimensions outside it are NULL.

    Orders are counted exactly. Most orders lie in one combination of all
    dimensions, and their number adds up like any sum. Only orders that lie in
    several are counted again as distinct keys for each subset, so the rows that
    are multiplied by the number of subsets stay few.
    """
    per_order = rows.groupBy(*dims, "order_key").agg(
        F.count(F.lit(1)).alias("units"), F.sum("sale_price").alias("revenue"), F.sum("gross_margin").alias("margin"))
    spread = F.count(F.lit(1)).over(Window.partitionBy("order_key")) > 1
    marked = per_order.withColumn("spread", F.col("order_key").isNotNull() & spread)
    single = F.col("order_key").isNotNull() & ~F.col("spread")
    # One row for each combination, and one more for each order that lies in several.
    split_key = F.when(F.col("spread"), F.col("order_key")).alias("order_key")
    cells = marked.groupBy(*dims, split_key).agg(
        F.sum("units").alias("units"), F.sum("revenue").alias("revenue"), F.sum("margin").alias("margin"),
        F.count_if(single).alias("orders"))
    # The first dimension has the highest bit of the grouping id, set where it is left out.
    names = F.array_compact(F.array(*(
        F.when(F.col("left_out").bitwiseAND(1 << (len(dims) - 1 - i)) == 0, F.lit(d)) for i, d in enumerate(dims))))
    cube = cells.cube(*dims).agg(
        F.grouping_id().alias("left_out"),
        F.sum("units").alias("units_sold"),
        (F.sum("orders") + F.countDistinct("order_key")).alias("order_count"),
        F.sum("revenue").cast("decimal(22,2)").alias("total_revenue"),
        F.sum("margin").cast("decimal(23,2)").alias("total_gross_margin"))
    cents, margin_cents = F.col("total_revenue") * 100, F.col("total_gross_margin") * 100
    return cube.select(
        F.array_join(names, ",").alias("grouped_by"), *dims,
        "units_sold", "order_count", "total_revenue", "total_gross_margin",
        rounded_ratio(cents, F.col("order_count") * 100, 2).alias("avg_order_value"),
        rounded_ratio(margin_cents, cents, 4).alias("gross_margin_pct"))


def column_profile(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Type, NULLs and approximate distinct values of every column, from a single scan.

    Each task keeps one HyperLogLog++ sketch of fixed size for every column, and
    only these are merged, whatever the number of rows or values. ``rsd`` is the
    relative standard deviation of the distinct counts.
    """
    fields = list(enumerate(df.schema.fields))
    totals = df.agg(
        F.count(F.lit(1)).alias("row_count"),
        *(F.count(F.col(f"`{f.name}`")).alias(f"filled_{i}") for i, f in fields),
        *(F.approx_count_distinct(F.col(f"`{f.name}`"), rsd).alias(f"distinct_{i}") for i, f in fields))
    columns = F.array(*(
        F.struct(
            F.lit(f.name).alias("column_name"), F.lit(i + 1).cast("bigint").alias("column_position"),
            F.lit(f.dataType.simpleString()).alias("data_type"), F.col("row_count"),
            (F.col("row_count") - F.col(f"filled_{i}")).alias("null_count"),
            F.col(f"distinct_{i}").cast("double").alias("approx_distinct"))
        for i, f in fields))
    return totals.select(F.inline(columns))
