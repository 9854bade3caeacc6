"""Intermediate models: enriched order items and the customer roll-up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ENRICHED_COLUMNS = [
    "order_item_key",
    "order_key",
    "customer_key",
    "product_key",
    "product_name",
    "brand",
    "category",
    "department",
    "distribution_center_key",
    "distribution_center_name",
    "order_status",
    "item_status",
    "order_date",
    "item_created_at",
    "shipped_at",
    "delivered_at",
    "returned_at",
    "sale_price",
    "unit_cost",
    "gross_margin",
    "is_returned",
]


def odd_order_keys(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Order keys of items that don't name exactly one order row, with the number they name (``order_rows``).

    Only keys are shuffled, each once per task.
    """
    named = items.select("order_key").where(F.col("order_key").isNotNull()).distinct()
    rows = orders.where(F.col("order_key").isNotNull()).groupBy("order_key").agg(F.count(F.lit(1)).alias("order_rows"))
    return named.join(rows, "order_key", "left").select(
        "order_key", F.coalesce("order_rows", F.lit(0)).alias("order_rows")).where("order_rows <> 1")


def items_by_order(items: DataFrame, odd_keys: DataFrame) -> DataFrame:
    """Each item once for every order row of its key, as an inner join with the orders gives it.

    ``odd_keys`` come from :func:`odd_order_keys`. There are few in sound sources, so
    they are broadcast once their size is known, and the items aren't shuffled.
    """
    times = F.when(F.col("order_key").isNotNull(), F.coalesce("order_rows", F.lit(1))).otherwise(0).cast("int")
    found = items.join(odd_keys, "order_key", "left").select(*items.columns, times.alias("_times"))
    repeated = F.explode(F.array_repeat(F.lit(True), F.col("_times"))).alias("_copy")
    return found.select(*items.columns, repeated).drop("_copy")


def priced_items(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Items matched to their order (inner) and product (left), with cost, margin and return flag.

    Items with a NULL or unknown order key drop out; an order key held by k
    order rows yields k copies of its items. Unknown products keep their
    revenue with NULL product columns and margin. ``is_returned`` follows the
    item's ``returned_at`` alone, whatever the statuses say.

    The catalogue is bounded (it does not grow with sales) and is joined
    straight from its scan, so Spark's size estimate stays that of the scan
    and the size-checked broadcast applies: the item table, whose hot
    products would skew a shuffle on ``product_key``, is never shuffled for
    it. The order join is the only one that shuffles items once the orders
    outgrow the broadcast threshold.
    """
    order_status = orders.select("order_key", "order_status")
    return with_prices(items.join(order_status, "order_key", "inner"), products)


def with_prices(items: DataFrame, products: DataFrame) -> DataFrame:
    """Items that are matched to their orders, with product columns, cost, margin and return flag."""
    product_cols = products.select(
        "product_key",
        "product_name",
        "brand",
        "category",
        "department",
        "cost",
        "distribution_center_key",
    )
    joined = items.join(product_cols, "product_key", "left")
    return joined.select(
        "order_item_key",
        "order_key",
        "customer_key",
        "product_key",
        "product_name",
        "brand",
        "category",
        "department",
        "distribution_center_key",
        *[c for c in ["order_status"] if c in items.columns],
        "item_status",
        "order_date",
        "item_created_at",
        "shipped_at",
        "delivered_at",
        "returned_at",
        "sale_price",
        F.col("cost").alias("unit_cost"),
        (F.col("sale_price") - F.col("cost")).alias("gross_margin"),
        F.col("returned_at").isNotNull().alias("is_returned"),
    )


def int_order_items_enriched(
    items: DataFrame, orders: DataFrame, products: DataFrame, centers: DataFrame
) -> DataFrame:
    """Priced items with the name of the center that ships their product (left join).

    Center keys are unique, so this lookup never changes the row count; the
    models that do not show the name (the facts) skip it.
    """
    center_names = centers.select("distribution_center_key", "distribution_center_name")
    return priced_items(items, orders, products).join(
        center_names, "distribution_center_key", "left"
    ).select(*ENRICHED_COLUMNS)


def int_customer_orders(items: DataFrame) -> DataFrame:
    """Lifetime summary per customer key over every staged item, orphans included."""
    return items.groupBy("customer_key").agg(
        F.countDistinct("order_key").alias("lifetime_order_count"),
        F.count(F.lit(1)).alias("lifetime_units"),
        F.sum("sale_price").alias("lifetime_order_value"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("most_recent_order_date"),
    )
