"""Finance marts and revenue reports over the item fact.

All revenue is gross: no report filters on status, so cancelled and returned
units count. Ratios are rounded half away from zero with exact arithmetic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.calendar import hours_between
from shelfwise.functions.ratios import rounded_ratio


def _cents(c: str):
    return F.col(c) * F.lit(100)


def with_segment(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Fact rows paired with their customer's channel and country (inner match).

    Items of unknown or NULL customers drop out. Only the three customer
    columns the marts need are carried into the join.
    """
    segment = customers.select("customer_key", "traffic_source", "country")
    return fact.join(segment, "customer_key", "inner")


def revenue_by(fact: DataFrame, customers: DataFrame, *dims) -> DataFrame:
    """Orders, units, revenue and margin of known customers' items by any dimensions.

    ``dims`` are columns of the fact or of the customer (channel, country,
    age, ...) or expressions over them. Items of unknown customers drop
    out, as in the segment mart; revenue is gross.
    """
    segment = customers.select(
        "customer_key", *[c for c in customers.columns if c != "customer_key" and c not in fact.columns]
    )
    return fact.join(segment, "customer_key", "inner").groupBy(*dims).agg(
        F.countDistinct("order_key").alias("order_count"),
        F.count(F.lit(1)).alias("units_sold"),
        F.sum("sale_price").alias("total_revenue"),
        F.sum("gross_margin").alias("total_gross_margin"),
    )


def mart_revenue_by_segment(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders, units, revenue, margin and average order value per channel and country."""
    grouped = revenue_by(fact, customers, "traffic_source", "country")
    return grouped.select(
        "traffic_source",
        "country",
        "order_count",
        "units_sold",
        "total_revenue",
        "total_gross_margin",
        rounded_ratio(_cents("total_revenue"), F.col("order_count") * F.lit(100), 2).alias(
            "avg_order_value"
        ),
    )


def mart_product_category_margin(fact: DataFrame) -> DataFrame:
    """Units, revenue, margin, margin share, returns and return rate per department and category."""
    grouped = fact.groupBy("department", "category").agg(
        F.count(F.lit(1)).alias("units_sold"),
        F.sum("sale_price").alias("total_revenue"),
        F.sum("gross_margin").alias("total_gross_margin"),
        F.count_if(F.col("is_returned")).alias("units_returned"),
    )
    return grouped.select(
        "department",
        "category",
        "units_sold",
        "total_revenue",
        "total_gross_margin",
        rounded_ratio(_cents("total_gross_margin"), _cents("total_revenue"), 4).alias(
            "gross_margin_pct"
        ),
        "units_returned",
        rounded_ratio(F.col("units_returned"), F.col("units_sold"), 4).alias("return_rate"),
    )


def revenue_by_month(fact: DataFrame) -> DataFrame:
    """Units, revenue, margin and returns per department and month of the item's order date."""
    return (
        fact.withColumn("order_month", F.trunc("order_date", "month"))
        .groupBy("department", "order_month")
        .agg(
            F.count(F.lit(1)).alias("units_sold"),
            F.sum("sale_price").alias("total_revenue"),
            F.sum("gross_margin").alias("total_gross_margin"),
            F.count_if(F.col("is_returned")).alias("units_returned"),
        )
    )


def revenue_by_center(fact: DataFrame, centers: DataFrame) -> DataFrame:
    """Units, orders, revenue and margin per shipping center, unknown centers included.

    The fact is aggregated first to one row per center key; only then is the
    (tiny) result named from the center table. An order counts at the first of
    its items from a center, found by sorting: a distinct count would hold every
    pair of center and order in memory, twice.
    """
    of_order = Window.partitionBy("order_key", "distribution_center_key").orderBy("order_key")
    numbered = fact.select(
        "distribution_center_key", "order_key", "sale_price", "gross_margin", F.row_number().over(of_order).alias("_nth"))
    grouped = numbered.groupBy("distribution_center_key").agg(
        F.count(F.lit(1)).alias("units_sold"),
        F.count_if(F.col("order_key").isNotNull() & (F.col("_nth") == 1)).alias("order_count"),
        F.sum("sale_price").alias("total_revenue"),
        F.sum("gross_margin").alias("total_gross_margin"),
    )
    names = centers.select("distribution_center_key", "distribution_center_name")
    return grouped.join(names, "distribution_center_key", "left").select(
        "distribution_center_key",
        "distribution_center_name",
        "units_sold",
        "order_count",
        "total_revenue",
        "total_gross_margin",
    )


def revenue_by_brand(enriched: DataFrame) -> DataFrame:
    """Units, revenue, margin and margin share per brand; unknown products join the NULL brand."""
    grouped = enriched.groupBy("brand").agg(
        F.count(F.lit(1)).alias("units_sold"),
        F.sum("sale_price").alias("total_revenue"),
        F.sum("gross_margin").alias("total_gross_margin"),
    )
    return grouped.select(
        "brand",
        "units_sold",
        "total_revenue",
        "total_gross_margin",
        rounded_ratio(_cents("total_gross_margin"), _cents("total_revenue"), 4).alias(
            "gross_margin_pct"
        ),
    )


def approx_orders_by_segment(fact: DataFrame, customers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Segment revenue with a HyperLogLog++ distinct order count.

    The sketch keeps a fixed-size state per group, so the aggregate needs no
    shuffle of distinct keys: it costs one partial aggregate per task and one
    small exchange, however many orders there are.
    """
    return with_segment(fact, customers).groupBy("traffic_source", "country").agg(
        F.approx_count_distinct("order_key", rsd).cast("double").alias("approx_order_count"),
        F.count(F.lit(1)).alias("units_sold"),
        F.sum("sale_price").alias("total_revenue"),
    )


def approx_customers_by_category(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct buying customers per department and category."""
    return fact.groupBy("department", "category").agg(
        F.approx_count_distinct("customer_key", rsd).cast("double").alias("approx_customers"),
        F.count(F.lit(1)).alias("units_sold"),
    )


def returns_status_mismatch(fact: DataFrame) -> DataFrame:
    """Units per (stored item status, return flag) pair."""
    return fact.groupBy("item_status", "is_returned").agg(F.count(F.lit(1)).alias("units"))


def fulfilment_lead_times(orders: DataFrame) -> DataFrame:
    """Per order status: orders, and hours from creation to shipping and shipping to delivery.

    Averages, minima and maxima are exact aggregates with partial combining,
    so a status holding most orders never gathers its rows in one task.
    """
    to_ship = hours_between(F.col("order_created_at"), F.col("shipped_at"))
    to_deliver = hours_between(F.col("shipped_at"), F.col("delivered_at"))
    return orders.groupBy("order_status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("shipped_at").alias("shipped_orders"),
        F.avg(to_ship).alias("avg_hours_to_ship"),
        F.min(to_ship).alias("min_hours_to_ship"),
        F.max(to_ship).alias("max_hours_to_ship"),
        F.count("delivered_at").alias("delivered_orders"),
        F.avg(to_deliver).alias("avg_hours_to_deliver"),
        F.min(to_deliver).alias("min_hours_to_deliver"),
        F.max(to_deliver).alias("max_hours_to_deliver"),
    )


def cohort_revenue(customers: DataFrame) -> DataFrame:
    """Per signup month: customers, buying customers, lifetime units and value, from the customer dimension."""
    return customers.groupBy(F.trunc("customer_created_at", "month").alias("signup_month")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count("lifetime_units").alias("buying_customers"),
        F.sum("lifetime_units").alias("lifetime_units"),
        F.sum("lifetime_order_value").alias("lifetime_order_value"),
    )
