"""Reports across orders, customers and the product history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.ratios import rounded_ratio
from shelfwise.plans.history import PRODUCT_SNAPSHOT_REPLAY_SQL, replay_history
from shelfwise.plans.models import Models, rounded_sql, with_models
from shelfwise.sources.storage import TableStore, job_folder


def restated_revenue(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Revenue by the department and category a product had when sold, against those it has now.

    A product's few versions are gathered into one row first, so each item meets
    its product once. Every item counts in exactly one row; values without a
    version are NULL.
    """
    version = F.struct("valid_from", "valid_to", "department", "category")
    versions = history.groupBy("product_key").agg(F.collect_list(version).alias("versions"))
    sold_at = F.col("item_created_at")
    then = F.filter("versions", lambda v: (v["valid_from"] <= sold_at) & (v["valid_to"].isNull() | (sold_at < v["valid_to"])))
    now = F.filter("versions", lambda v: v["valid_to"].isNull())
    items = fact.select("product_key", "item_created_at", "sale_price").join(versions, "product_key", "left")
    found = items.select("sale_price", F.get(then, F.lit(0)).alias("then"), F.get(now, F.lit(0)).alias("now"))
    return found.groupBy(
        F.col("then").isNotNull().alias("known_then"),
        F.col("then.department").alias("department_then"), F.col("then.category").alias("category_then"),
        F.col("now.department").alias("department_now"), F.col("now.category").alias("category_now"),
    ).agg(F.count(F.lit(1)).alias("units_sold"), F.sum("sale_price").alias("total_revenue"))


def category_restatement(spark: SparkSession, location: str) -> DataFrame:
    """Restated revenue of all items sold since the first catalogue extract."""
    job = replay_history(spark, location, "category_restatement")
    path = job.store.stage(job.history(), "versions")
    history = job.store.read_path(path)
    since = history.select(F.min("valid_from")).scalar()
    return restated_revenue(Models(spark, location).fct_order_items.where(F.col("item_created_at") >= since), history)


def pairs_in_baskets(baskets: DataFrame) -> DataFrame:
    """Pairs of products in the same order, with their lift over chance.

    ``baskets`` holds each ``product_key`` of an ``order_key`` once.
    """
    orders = baskets.groupBy("product_key").agg(F.count(F.lit(1)).alias("orders"))
    total = baskets.select(F.countDistinct("order_key")).scalar()
    a, b = (baskets.withColumnRenamed("product_key", f"product_key_{side}") for side in "ab")
    pairs = a.join(b, "order_key").where("product_key_a < product_key_b")
    counted = pairs.groupBy("product_key_a", "product_key_b").agg(F.count(F.lit(1)).alias("orders_together"))
    for side in "ab":
        counted = counted.join(orders.toDF(f"product_key_{side}", f"orders_{side}"), f"product_key_{side}")
    lift = F.col("orders_together").cast("double") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return counted.select(
        "product_key_a", "product_key_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def products_bought_together(spark: SparkSession, location: str) -> DataFrame:
    """How often products share an order; the baskets are stored once and read for every count."""
    fact = Models(spark, location).fct_order_items
    baskets = fact.where("product_key is not null").select("order_key", "product_key").distinct()
    store = TableStore(spark, job_folder(spark, "products_bought_together"))
    return pairs_in_baskets(store.read_path(store.stage(baskets, "baskets"), baskets.schema))


def retention(fact: DataFrame) -> DataFrame:
    """Active customers and revenue of each monthly cohort, for every month up to the newest.

    Items are first added up by customer and month, so that a customer who buys
    very often is a few rows in every later step.
    """
    monthly = fact.where("customer_key is not null and order_date is not null").groupBy(
        "customer_key", F.trunc("order_date", "month").alias("month")).agg(F.sum("sale_price").alias("revenue"))
    cohort = F.min("month").over(Window.partitionBy("customer_key")).alias("cohort_month")
    active = monthly.select("month", "revenue", cohort).groupBy("cohort_month", "month").agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("revenue").cast("decimal(22,2)").alias("total_revenue"))
    newest = active.select(F.max("month")).scalar()
    grid = active.where("cohort_month = month").select(
        "cohort_month", F.col("active_customers").alias("cohort_customers"),
        F.posexplode(F.sequence("cohort_month", newest, F.expr("interval 1 month"))).alias("months_since", "month"))
    customers = F.coalesce("active_customers", F.lit(0))
    return grid.join(active, ["cohort_month", "month"], "left").select(
        "cohort_month", F.col("months_since").cast("bigint").alias("months_since"), "cohort_customers",
        customers.alias("active_customers"),
        rounded_ratio(customers, F.col("cohort_customers"), 4).alias("retention_rate"), "total_revenue")


def customer_retention(spark: SparkSession, location: str) -> DataFrame:
    return retention(Models(spark, location).fct_order_items)


# Reference SQL (DuckDB dialect, raw tables as views).
_FACT_SQL = f"({with_models('SELECT * FROM fct_order_items')})"
CATEGORY_RESTATEMENT_SQL = f"""WITH history AS ({PRODUCT_SNAPSHOT_REPLAY_SQL})
SELECT t.product_key IS NOT NULL AS known_then, t.department AS department_then, t.category AS category_then,
       n.department AS department_now, n.category AS category_now, count(*) AS units_sold,
       CAST(sum(f.sale_price) AS DECIMAL(22,2)) AS total_revenue
FROM {_FACT_SQL} f
LEFT JOIN history t ON t.product_key = f.product_key AND t.valid_from <= f.item_created_at
                   AND (t.valid_to IS NULL OR f.item_created_at < t.valid_to)
LEFT JOIN history n ON n.product_key = f.product_key AND n.valid_to IS NULL
WHERE f.item_created_at >= (SELECT min(extracted_at) FROM product_extracts) GROUP BY ALL"""
PRODUCTS_BOUGHT_TOGETHER_SQL = f"""WITH baskets AS (
    SELECT DISTINCT order_key, product_key FROM {_FACT_SQL} WHERE product_key IS NOT NULL),
held AS (SELECT product_key, count(*) AS n FROM baskets GROUP BY 1)
SELECT p.*, a.n AS orders_a, b.n AS orders_b,
       CAST(p.orders_together AS DOUBLE) * (SELECT count(DISTINCT order_key) FROM baskets) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM (SELECT x.product_key AS product_key_a, y.product_key AS product_key_b, count(*) AS orders_together
      FROM baskets x JOIN baskets y ON x.order_key = y.order_key AND x.product_key < y.product_key GROUP BY 1, 2) p
JOIN held a ON a.product_key = p.product_key_a JOIN held b ON b.product_key = p.product_key_b"""
CUSTOMER_RETENTION_SQL = f"""WITH bought AS (
    SELECT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS m, sale_price FROM {_FACT_SQL}
    WHERE customer_key IS NOT NULL AND order_date IS NOT NULL),
joined AS (SELECT customer_key, min(m) AS cohort FROM bought GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS n FROM joined GROUP BY 1),
months AS (SELECT CAST(unnest(generate_series((SELECT min(m) FROM bought), (SELECT max(m) FROM bought), INTERVAL 1 MONTH)) AS DATE) AS m),
active AS (
    SELECT cohort, m, count(DISTINCT customer_key) AS k, CAST(sum(sale_price) AS DECIMAL(22,2)) AS revenue
    FROM bought JOIN joined USING (customer_key) GROUP BY 1, 2)
SELECT s.cohort, datediff('month', s.cohort, months.m), s.n, coalesce(a.k, 0), {rounded_sql("coalesce(a.k, 0)", "s.n", 4)}, a.revenue
FROM sizes s JOIN months ON months.m >= s.cohort LEFT JOIN active a ON a.cohort = s.cohort AND a.m = months.m"""
