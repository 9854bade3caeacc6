"""Named core queries: staging, intermediates, dimensions, facts, marts, reports.

Each function reads the sources at ``location`` and returns a lazy
DataFrame; none of them writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import marts
from shelfwise.operators.metrics import metrics_by_all
from shelfwise.plans.models import Models, calendar_sql, cents_sql, rounded_sql, with_models


def stg_customers(spark: SparkSession, location: str) -> DataFrame:
    return Models(spark, location).stg_customers


def stg_orders(spark: SparkSession, location: str) -> DataFrame:
    return Models(spark, location).stg_orders


def stg_order_items(spark: SparkSession, location: str) -> DataFrame:
    return Models(spark, location).stg_order_items


def stg_products(spark: SparkSession, location: str) -> DataFrame:
    return Models(spark, location).stg_products


def stg_distribution_centers(spark: SparkSession, location: str) -> DataFrame:
    return Models(spark, location).stg_distribution_centers


def int_order_items_enriched(spark: SparkSession, location: str) -> DataFrame:
    return Models(spark, location).int_order_items_enriched


def int_customer_orders(spark: SparkSession, location: str) -> DataFrame:
    return Models(spark, location).int_customer_orders


def dim_customers(spark: SparkSession, location: str) -> DataFrame:
    return Models(spark, location).dim_customers


def dim_products(spark: SparkSession, location: str) -> DataFrame:
    return Models(spark, location).dim_products


def dim_distribution_centers(spark: SparkSession, location: str) -> DataFrame:
    return Models(spark, location).dim_distribution_centers


def dim_dates(spark: SparkSession, location: str) -> DataFrame:
    return Models(spark, location).dim_dates


def dim_dates_spine(spark: SparkSession, location: str) -> DataFrame:
    return Models(spark, location).dim_dates_spine


def fct_orders(spark: SparkSession, location: str) -> DataFrame:
    return Models(spark, location).fct_orders


def fct_order_items(spark: SparkSession, location: str) -> DataFrame:
    return Models(spark, location).fct_order_items


def mart_revenue_by_segment(spark: SparkSession, location: str) -> DataFrame:
    return Models(spark, location).mart_revenue_by_segment


def mart_product_category_margin(spark: SparkSession, location: str) -> DataFrame:
    return Models(spark, location).mart_product_category_margin


def revenue_by_month(spark: SparkSession, location: str) -> DataFrame:
    return marts.revenue_by_month(Models(spark, location).fct_order_items)


def revenue_by_center(spark: SparkSession, location: str) -> DataFrame:
    m = Models(spark, location)
    return marts.revenue_by_center(m.fct_order_items, m.stg_distribution_centers)


def revenue_by_brand(spark: SparkSession, location: str) -> DataFrame:
    return marts.revenue_by_brand(Models(spark, location).priced_items)


def approx_orders_by_segment(spark: SparkSession, location: str) -> DataFrame:
    m = Models(spark, location)
    return marts.approx_orders_by_segment(m.fct_order_items, m.dim_customers)


def approx_customers_by_category(spark: SparkSession, location: str) -> DataFrame:
    return marts.approx_customers_by_category(Models(spark, location).fct_order_items)


def returns_status_mismatch(spark: SparkSession, location: str) -> DataFrame:
    return marts.returns_status_mismatch(Models(spark, location).fct_order_items)


def revenue_by_channel_and_month(spark: SparkSession, location: str) -> DataFrame:
    """Orders, units, revenue and margin per acquisition channel and month of the item's order date."""
    m = Models(spark, location)
    return marts.revenue_by(
        m.fct_order_items,
        m.stg_customers,
        "traffic_source",
        F.trunc("order_date", "month").alias("order_month"),
    )


METRIC_DIMENSIONS = ["traffic_source", "country", "department", "order_year"]


def governed_metrics(spark: SparkSession, location: str) -> DataFrame:
    """Revenue, margin and order value by every combination of channel, country, department and year.

    Items of unknown customers count under NULL, so every total is complete.
    """
    m = Models(spark, location)
    segment = m.stg_customers.select("customer_key", "traffic_source", "country")
    rows = m.fct_order_items.withColumn("order_year", F.year("order_date").cast("bigint"))
    return metrics_by_all(rows.join(segment, "customer_key", "left"), METRIC_DIMENSIONS)


def order_fulfilment_lead_times(spark: SparkSession, location: str) -> DataFrame:
    return marts.fulfilment_lead_times(Models(spark, location).stg_orders)


def customer_cohort_revenue(spark: SparkSession, location: str) -> DataFrame:
    return marts.cohort_revenue(Models(spark, location).dim_customers)


def mart_grain_check(spark: SparkSession, location: str) -> DataFrame:
    """Grain values held by two or more rows of either finance mart (NULL equals NULL)."""
    m = Models(spark, location)

    def repeats(df: DataFrame, name: str, a: str, b: str) -> DataFrame:
        return (
            df.groupBy(a, b)
            .agg(F.count(F.lit(1)).alias("n_records"))
            .where(F.col("n_records") > 1)
            .select(
                F.lit(name).alias("mart_name"),
                F.col(a).alias("level_1"),
                F.col(b).alias("level_2"),
                "n_records",
            )
        )

    return repeats(
        m.mart_revenue_by_segment, "mart_revenue_by_segment", "traffic_source", "country"
    ).unionByName(
        repeats(
            m.mart_product_category_margin, "mart_product_category_margin", "department", "category"
        )
    )


def mart_revenue_tieout(spark: SparkSession, location: str) -> DataFrame:
    """Fact revenue against both marts, with revenue lost to unknown customers.

    One pass over the fact: revenue is summed per customer first, so that no
    customer brings more than one row to the join that tells whether it is
    known. Both the total and the unmatched share come out of that. The mart totals are
    summed from the marts themselves, as scalar subqueries.
    """
    m = Models(spark, location)
    zero = F.lit(0).cast("decimal(22,2)")
    fact = m.fct_order_items.groupBy("customer_key").agg(F.sum("sale_price").alias("revenue"))
    known = m.dim_customers.select("customer_key").distinct().withColumn("_known", F.lit(True))
    tagged = fact.join(known, "customer_key", "left")
    fact_side = tagged.agg(
        F.coalesce(F.sum("revenue"), zero).cast("decimal(22,2)").alias("fact_revenue"),
        F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("revenue"))), zero)
        .cast("decimal(22,2)")
        .alias("unmatched_customer_revenue"),
    )
    category = m.mart_product_category_margin.agg(
        F.coalesce(F.sum("total_revenue"), zero).cast("decimal(22,2)")
    ).scalar()
    segment = m.mart_revenue_by_segment.agg(
        F.coalesce(F.sum("total_revenue"), zero).cast("decimal(22,2)")
    ).scalar()
    return fact_side.select(
        "fact_revenue",
        category.alias("category_mart_revenue"),
        segment.alias("segment_mart_revenue"),
        "unmatched_customer_revenue",
    )


def customer_value_tieout(spark: SparkSession, location: str) -> DataFrame:
    """Customers whose lifetime value differs from their item-fact revenue."""
    m = Models(spark, location)
    revenue = m.fct_order_items.groupBy("customer_key").agg(
        F.sum("sale_price").cast("decimal(22,2)").alias("fact_revenue")
    )
    joined = m.dim_customers.select("customer_key", "lifetime_order_value").join(
        revenue, "customer_key", "left"
    )
    return joined.where(
        ~F.col("lifetime_order_value").eqNullSafe(F.col("fact_revenue"))
    ).select("customer_key", "lifetime_order_value", "fact_revenue")


def order_item_count_mismatch(spark: SparkSession, location: str) -> DataFrame:
    """Distinct orders whose declared item count differs from the rolled-up one."""
    return (
        Models(spark, location)
        .fct_orders.select("order_key", "num_items", "item_count")
        .where(~F.col("num_items").eqNullSafe(F.col("item_count")))
        .distinct()
    )


# Reference SQL (DuckDB dialect, raw tables as views) for each query above.
STG_CUSTOMERS_SQL = with_models("SELECT * FROM stg_customers")
STG_ORDERS_SQL = with_models("SELECT * FROM stg_orders")
STG_ORDER_ITEMS_SQL = with_models("SELECT * FROM stg_order_items")
STG_PRODUCTS_SQL = with_models("SELECT * FROM stg_products")
STG_DISTRIBUTION_CENTERS_SQL = with_models("SELECT * FROM stg_distribution_centers")
INT_ORDER_ITEMS_ENRICHED_SQL = with_models("SELECT * FROM int_order_items_enriched")
INT_CUSTOMER_ORDERS_SQL = with_models("SELECT * FROM int_customer_orders")
DIM_CUSTOMERS_SQL = with_models("SELECT * FROM dim_customers")
DIM_PRODUCTS_SQL = with_models("SELECT * FROM dim_products")
DIM_DISTRIBUTION_CENTERS_SQL = with_models("SELECT * FROM dim_distribution_centers")
DIM_DATES_SQL = with_models("SELECT * FROM dim_dates")
DIM_DATES_SPINE_SQL = with_models(
    f"""SELECT {calendar_sql("s.d")}, s.d IN (SELECT date_key FROM dim_dates) AS is_observed
    FROM (SELECT CAST(unnest(generate_series(min(date_key), max(date_key), INTERVAL 1 DAY)) AS DATE) AS d
          FROM dim_dates) s"""
)
FCT_ORDERS_SQL = with_models("SELECT * FROM fct_orders")
FCT_ORDER_ITEMS_SQL = with_models("SELECT * FROM fct_order_items")
MART_REVENUE_BY_SEGMENT_SQL = with_models("SELECT * FROM mart_revenue_by_segment")
MART_PRODUCT_CATEGORY_MARGIN_SQL = with_models("SELECT * FROM mart_product_category_margin")
REVENUE_BY_MONTH_SQL = with_models(
    """SELECT department, CAST(date_trunc('month', order_date) AS DATE) AS order_month,
           count(*) AS units_sold, CAST(sum(sale_price) AS DECIMAL(22,2)) AS total_revenue,
           CAST(sum(gross_margin) AS DECIMAL(23,2)) AS total_gross_margin,
           count(*) FILTER (WHERE is_returned) AS units_returned
    FROM fct_order_items GROUP BY 1, 2"""
)
REVENUE_BY_CENTER_SQL = with_models(
    """SELECT f.distribution_center_key, max(c.distribution_center_name) AS distribution_center_name,
           count(*) AS units_sold, count(DISTINCT f.order_key) AS order_count,
           CAST(sum(f.sale_price) AS DECIMAL(22,2)) AS total_revenue,
           CAST(sum(f.gross_margin) AS DECIMAL(23,2)) AS total_gross_margin
    FROM fct_order_items f
    LEFT JOIN stg_distribution_centers c ON f.distribution_center_key = c.distribution_center_key
    GROUP BY f.distribution_center_key"""
)
REVENUE_BY_BRAND_SQL = with_models(
    f"""SELECT brand, count(*) AS units_sold, CAST(sum(sale_price) AS DECIMAL(22,2)) AS total_revenue,
           CAST(sum(gross_margin) AS DECIMAL(23,2)) AS total_gross_margin,
           {rounded_sql(cents_sql("sum(gross_margin)"), cents_sql("sum(sale_price)"), 4)}
               AS gross_margin_pct
    FROM int_order_items_enriched GROUP BY brand"""
)
RETURNS_STATUS_MISMATCH_SQL = with_models(
    "SELECT item_status, is_returned, count(*) AS units FROM fct_order_items GROUP BY 1, 2"
)
MART_GRAIN_CHECK_SQL = with_models(
    """SELECT 'mart_revenue_by_segment' AS mart_name, traffic_source AS level_1, country AS level_2,
           count(*) AS n_records
    FROM mart_revenue_by_segment GROUP BY 2, 3 HAVING count(*) > 1
    UNION ALL
    SELECT 'mart_product_category_margin', department, category, count(*)
    FROM mart_product_category_margin GROUP BY 2, 3 HAVING count(*) > 1"""
)
MART_REVENUE_TIEOUT_SQL = with_models(
    """SELECT
        CAST(coalesce((SELECT sum(sale_price) FROM fct_order_items), 0) AS DECIMAL(22,2)) AS fact_revenue,
        CAST(coalesce((SELECT sum(total_revenue) FROM mart_product_category_margin), 0) AS DECIMAL(22,2))
            AS category_mart_revenue,
        CAST(coalesce((SELECT sum(total_revenue) FROM mart_revenue_by_segment), 0) AS DECIMAL(22,2))
            AS segment_mart_revenue,
        CAST(coalesce((SELECT sum(sale_price) FROM fct_order_items
                       WHERE customer_key IS NULL
                          OR customer_key NOT IN (SELECT customer_key FROM dim_customers)), 0)
             AS DECIMAL(22,2)) AS unmatched_customer_revenue"""
)
CUSTOMER_VALUE_TIEOUT_SQL = with_models(
    """SELECT d.customer_key, d.lifetime_order_value, f.fact_revenue
    FROM dim_customers d
    LEFT JOIN (SELECT customer_key, CAST(sum(sale_price) AS DECIMAL(22,2)) AS fact_revenue
               FROM fct_order_items GROUP BY customer_key) f ON d.customer_key = f.customer_key
    WHERE d.lifetime_order_value IS DISTINCT FROM f.fact_revenue"""
)
ORDER_ITEM_COUNT_MISMATCH_SQL = with_models(
    """SELECT DISTINCT order_key, num_items, item_count FROM fct_orders
    WHERE num_items IS DISTINCT FROM item_count"""
)
REVENUE_BY_CHANNEL_AND_MONTH_SQL = with_models(
    """SELECT c.traffic_source, CAST(date_trunc('month', f.order_date) AS DATE) AS order_month,
           count(DISTINCT f.order_key) AS order_count, count(*) AS units_sold,
           CAST(sum(f.sale_price) AS DECIMAL(22,2)) AS total_revenue,
           CAST(sum(f.gross_margin) AS DECIMAL(23,2)) AS total_gross_margin
    FROM fct_order_items f JOIN stg_customers c ON f.customer_key = c.customer_key
    GROUP BY 1, 2"""
)
GOVERNED_METRICS_SQL = with_models(
    f"""SELECT concat_ws(',', {", ".join(f"CASE WHEN GROUPING({d}) = 0 THEN '{d}' END" for d in METRIC_DIMENSIONS)})
               AS grouped_by, {", ".join(METRIC_DIMENSIONS)}, count(*) AS units_sold,
           count(DISTINCT order_key) AS order_count, CAST(sum(sale_price) AS DECIMAL(22,2)) AS total_revenue,
           CAST(sum(gross_margin) AS DECIMAL(23,2)) AS total_gross_margin,
           {rounded_sql(cents_sql("sum(sale_price)"), "count(DISTINCT order_key) * 100", 2)} AS avg_order_value,
           {rounded_sql(cents_sql("sum(gross_margin)"), cents_sql("sum(sale_price)"), 4)} AS gross_margin_pct
    FROM (SELECT f.*, c.traffic_source, c.country, CAST(year(f.order_date) AS BIGINT) AS order_year
          FROM fct_order_items f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key)
    GROUP BY CUBE ({", ".join(METRIC_DIMENSIONS)})"""
)
ORDER_FULFILMENT_LEAD_TIMES_SQL = with_models(
    """SELECT order_status, count(*) AS orders, count(shipped_at) AS shipped_orders,
           avg((epoch_us(shipped_at) - epoch_us(order_created_at)) / 3.6e9) AS avg_hours_to_ship,
           min((epoch_us(shipped_at) - epoch_us(order_created_at)) / 3.6e9) AS min_hours_to_ship,
           max((epoch_us(shipped_at) - epoch_us(order_created_at)) / 3.6e9) AS max_hours_to_ship,
           count(delivered_at) AS delivered_orders,
           avg((epoch_us(delivered_at) - epoch_us(shipped_at)) / 3.6e9) AS avg_hours_to_deliver,
           min((epoch_us(delivered_at) - epoch_us(shipped_at)) / 3.6e9) AS min_hours_to_deliver,
           max((epoch_us(delivered_at) - epoch_us(shipped_at)) / 3.6e9) AS max_hours_to_deliver
    FROM stg_orders GROUP BY order_status"""
)
CUSTOMER_COHORT_REVENUE_SQL = with_models(
    """SELECT CAST(date_trunc('month', customer_created_at) AS DATE) AS signup_month,
           count(*) AS customers, count(lifetime_units) AS buying_customers,
           sum(lifetime_units) AS lifetime_units,
           CAST(sum(lifetime_order_value) AS DECIMAL(32,2)) AS lifetime_order_value
    FROM dim_customers GROUP BY 1"""
)
