"""Dimensions: customers, products, distribution centers and dates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.calendar import calendar_attributes

CUSTOMER_MEASURES = [
    "lifetime_order_count",
    "lifetime_units",
    "lifetime_order_value",
    "first_order_date",
    "most_recent_order_date",
]


def dim_customers(customers: DataFrame, lifetime: DataFrame) -> DataFrame:
    """Every staged customer with its lifetime summary; no activity gives NULLs.

    The roll-up is already one row per customer key, so the left join never
    multiplies customers, and roll-up rows of unknown customers fall away.
    """
    return customers.join(lifetime, "customer_key", "left").select(
        *customers.columns, *CUSTOMER_MEASURES
    )


def dim_products(products: DataFrame, centers: DataFrame) -> DataFrame:
    """Products with list margin and the name of their distribution center."""
    names = centers.select("distribution_center_key", "distribution_center_name")
    return products.join(names, "distribution_center_key", "left").select(
        "product_key",
        "product_name",
        "brand",
        "category",
        "department",
        "sku",
        "cost",
        "retail_price",
        (F.col("retail_price") - F.col("cost")).alias("list_margin"),
        "distribution_center_key",
        "distribution_center_name",
    )


def dim_distribution_centers(centers: DataFrame) -> DataFrame:
    return centers.select(
        "distribution_center_key", "distribution_center_name", "latitude", "longitude"
    )


def observed_dates(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct non-null dates: order dates, item dates, item ship and delivery dates.

    The item table is scanned once: its three dates are exploded from one
    array, and each task pre-aggregates to its few thousand distinct dates
    before the shuffle. Return dates and the order header's fulfilment dates
    are deliberately not used, so the result has gaps.
    """
    item_dates = items.select(
        F.explode(
            F.array(
                F.col("order_date"),
                F.to_date("shipped_at"),
                F.to_date("delivered_at"),
            )
        ).alias("d")
    )
    order_dates = orders.select(F.col("order_date").alias("d"))
    return order_dates.unionByName(item_dates).where(F.col("d").isNotNull()).distinct()


def dim_dates(orders: DataFrame, items: DataFrame) -> DataFrame:
    """One row per observed date with calendar attributes."""
    return observed_dates(orders, items).select(*calendar_attributes(F.col("d")))


def dim_dates_spine(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Gap-free calendar between the first and last observed date.

    The bounds come from one global aggregate; ``sequence`` then expands a
    single row into the calendar (a few thousand days), which is joined back
    to the observed dates to flag them.
    """
    seen = observed_dates(orders, items)
    bounds = seen.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("d")
    )
    flagged = days.join(seen.withColumn("is_observed", F.lit(True)), "d", "left")
    return flagged.select(
        *calendar_attributes(F.col("d")),
        F.coalesce(F.col("is_observed"), F.lit(False)).alias("is_observed"),
    )
