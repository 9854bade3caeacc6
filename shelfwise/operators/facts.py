"""Facts: one row per order header, and one row per unit sold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FACT_ITEM_COLUMNS = [
    "order_item_key",
    "order_key",
    "customer_key",
    "product_key",
    "category",
    "department",
    "distribution_center_key",
    "item_status",
    "order_date",
    "item_created_at",
    "shipped_at",
    "delivered_at",
    "returned_at",
    "is_returned",
    "sale_price",
    "unit_cost",
    "gross_margin",
]

ORDER_MEASURES = ["item_count", "total_revenue", "total_gross_margin", "returned_item_count"]


def fct_order_items(enriched: DataFrame) -> DataFrame:
    """The item fact as a full build: every enriched row, no time filter."""
    return enriched.select(*FACT_ITEM_COLUMNS)


def order_rollup(enriched: DataFrame) -> DataFrame:
    """Item measures per order key.

    The enriched rows come out of a join on ``order_key``, so they are
    already partitioned on it and this aggregate needs no further shuffle.
    """
    return enriched.groupBy("order_key").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.sum("sale_price").alias("total_revenue"),
        F.sum("gross_margin").alias("total_gross_margin"),
        F.count_if(F.col("is_returned")).alias("returned_item_count"),
    )


def fct_orders(orders: DataFrame, enriched: DataFrame) -> DataFrame:
    """Every staged order row with the roll-up of its enriched items.

    Orders without items, and NULL order keys, get NULL in all four measures.
    An order key held by k order rows shows k times its items' totals on each
    of those rows, because enrichment repeats each item once per order row.
    """
    return orders.join(order_rollup(enriched), "order_key", "left").select(
        "order_key",
        "customer_key",
        "order_date",
        "order_status",
        "num_items",
        "shipped_at",
        "delivered_at",
        "returned_at",
        *ORDER_MEASURES,
    )
