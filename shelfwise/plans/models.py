"""The warehouse's model graph over one source location, built lazily.

Models compose into Catalyst plans; nothing runs until a caller acts on one.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import dimensions, enrichment, facts, marts, staging
from shelfwise.sources.tables import load_sources

# Build order of the stored models, with the models each one reads.
LINEAGE: dict[str, list[str]] = {
    "stg_customers": [],
    "stg_orders": [],
    "stg_order_items": [],
    "stg_products": [],
    "stg_distribution_centers": [],
    "dim_customers": ["stg_customers", "stg_order_items"],
    "dim_products": ["stg_products", "stg_distribution_centers"],
    "dim_distribution_centers": ["stg_distribution_centers"],
    "dim_dates": ["stg_orders", "stg_order_items"],
    "fct_orders": ["stg_orders", "stg_order_items", "stg_products", "stg_distribution_centers"],
    "fct_order_items": [
        "stg_orders",
        "stg_order_items",
        "stg_products",
        "stg_distribution_centers",
    ],
    "mart_revenue_by_segment": ["fct_order_items", "dim_customers"],
    "mart_product_category_margin": ["fct_order_items"],
}


class Models:
    """Every model of the warehouse over the sources at ``location``.

    ``items`` replaces the raw order-item source (for instance with its
    current state after later extracts); ``fact`` replaces the item fact that
    the marts read (for instance with the incrementally loaded one).
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        items: DataFrame | None = None,
        fact: DataFrame | None = None,
        sources: dict[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.location = location
        self.sources = dict(sources) if sources is not None else load_sources(spark, location)
        if items is not None:
            self.sources["order_items"] = items
        self._fact = fact

    @cached_property
    def staged(self) -> dict[str, DataFrame]:
        return staging.stage_all(self.sources)

    @property
    def stg_customers(self) -> DataFrame:
        return self.staged["stg_customers"]

    @property
    def stg_orders(self) -> DataFrame:
        return self.staged["stg_orders"]

    @property
    def stg_order_items(self) -> DataFrame:
        return self.staged["stg_order_items"]

    @property
    def stg_products(self) -> DataFrame:
        return self.staged["stg_products"]

    @property
    def stg_distribution_centers(self) -> DataFrame:
        return self.staged["stg_distribution_centers"]

    @property
    def priced_items(self) -> DataFrame:
        """Enriched items without the center name: what the facts are built from."""
        return enrichment.priced_items(self.stg_order_items, self.stg_orders, self.stg_products)

    @property
    def int_order_items_enriched(self) -> DataFrame:
        return enrichment.int_order_items_enriched(
            self.stg_order_items,
            self.stg_orders,
            self.stg_products,
            self.stg_distribution_centers,
        )

    @property
    def int_customer_orders(self) -> DataFrame:
        return enrichment.int_customer_orders(self.stg_order_items)

    @property
    def dim_customers(self) -> DataFrame:
        return dimensions.dim_customers(self.stg_customers, self.int_customer_orders)

    @property
    def dim_products(self) -> DataFrame:
        return dimensions.dim_products(self.stg_products, self.stg_distribution_centers)

    @property
    def dim_distribution_centers(self) -> DataFrame:
        return dimensions.dim_distribution_centers(self.stg_distribution_centers)

    @property
    def dim_dates(self) -> DataFrame:
        return dimensions.dim_dates(self.stg_orders, self.stg_order_items)

    @property
    def dim_dates_spine(self) -> DataFrame:
        return dimensions.dim_dates_spine(self.stg_orders, self.stg_order_items)

    @property
    def fct_orders(self) -> DataFrame:
        return facts.fct_orders(self.stg_orders, self.priced_items)

    @property
    def fct_order_items(self) -> DataFrame:
        if self._fact is not None:
            return self._fact
        return facts.fct_order_items(self.priced_items)

    @property
    def mart_revenue_by_segment(self) -> DataFrame:
        return marts.mart_revenue_by_segment(self.fct_order_items, self.dim_customers)

    @property
    def mart_product_category_margin(self) -> DataFrame:
        return marts.mart_product_category_margin(self.fct_order_items)

    def model(self, name: str) -> DataFrame:
        return getattr(self, name)


def staged_items_sql(items: str) -> str:
    """Staged items in SQL over a relation with the raw order-item columns."""
    return f"""
    SELECT id AS order_item_key, order_id AS order_key, user_id AS customer_key,
           product_id AS product_key, inventory_item_id, status AS item_status, sale_price,
           created_at AS item_created_at, CAST(created_at AS DATE) AS order_date,
           shipped_at, delivered_at, returned_at
    FROM {items}"""


def enriched_sql(staged: str) -> str:
    """Enrichment in SQL over a relation of staged items."""
    return f"""
    SELECT i.order_item_key, i.order_key, i.customer_key, i.product_key, p.product_name,
           p.brand, p.category, p.department, p.distribution_center_key,
           c.distribution_center_name, o.order_status, i.item_status, i.order_date,
           i.item_created_at, i.shipped_at, i.delivered_at, i.returned_at, i.sale_price,
           p.cost AS unit_cost, i.sale_price - p.cost AS gross_margin,
           i.returned_at IS NOT NULL AS is_returned
    FROM {staged} i
    JOIN stg_orders o ON i.order_key = o.order_key
    LEFT JOIN stg_products p ON i.product_key = p.product_key
    LEFT JOIN stg_distribution_centers c ON p.distribution_center_key = c.distribution_center_key"""


FACT_COLUMNS_SQL = """order_item_key, order_key, customer_key, product_key, category, department,
           distribution_center_key, item_status, order_date, item_created_at, shipped_at,
           delivered_at, returned_at, is_returned, sale_price, unit_cost, gross_margin"""


def fact_sql(enriched: str, distinct: bool = False) -> str:
    """Item-fact columns in SQL over a relation of enriched items."""
    return f"SELECT {'DISTINCT ' if distinct else ''}{FACT_COLUMNS_SQL} FROM {enriched}"


def upsert_sql(target: str, batch: str) -> str:
    """Keyed upsert in SQL: replaced rows, untouched rows, and new keys."""
    return f"""
    SELECT b.* FROM {target} t JOIN {batch} b ON t.order_item_key = b.order_item_key
    UNION ALL
    SELECT t.* FROM {target} t
    WHERE NOT EXISTS (SELECT 1 FROM {batch} b WHERE b.order_item_key = t.order_item_key)
    UNION ALL
    SELECT b.* FROM {batch} b
    WHERE NOT EXISTS (SELECT 1 FROM {target} t WHERE t.order_item_key = b.order_item_key)"""


# The same model graph as SQL common table expressions over the raw tables,
# used as an independent statement of what each model holds. ``items`` and
# ``products`` name the relations read as these sources.
def model_ctes(items: str = "order_items", products: str = "products") -> str:
    return f"""
stg_customers AS (
    SELECT id AS customer_key, first_name, last_name, email, age, gender, city, state,
           postal_code, country, traffic_source, created_at AS customer_created_at
    FROM shop_users),
stg_orders AS (
    SELECT order_id AS order_key, user_id AS customer_key, status AS order_status,
           num_of_item AS num_items, created_at AS order_created_at,
           CAST(created_at AS DATE) AS order_date, shipped_at, delivered_at, returned_at
    FROM shop_orders),
stg_order_items AS ({staged_items_sql(items)}),
stg_products AS (
    SELECT id AS product_key, name AS product_name, brand, category, department, sku, cost,
           retail_price, distribution_center_id AS distribution_center_key
    FROM {products}),
stg_distribution_centers AS (
    SELECT id AS distribution_center_key, name AS distribution_center_name, latitude, longitude
    FROM distribution_centers),
int_order_items_enriched AS ({enriched_sql("stg_order_items")}),
fct_order_items AS ({fact_sql("int_order_items_enriched")}),
int_customer_orders AS (
    SELECT customer_key, count(DISTINCT order_key) AS lifetime_order_count,
           count(*) AS lifetime_units,
           CAST(sum(sale_price) AS DECIMAL(22,2)) AS lifetime_order_value,
           min(order_date) AS first_order_date, max(order_date) AS most_recent_order_date
    FROM stg_order_items GROUP BY customer_key),
dim_customers AS (
    SELECT c.*, r.lifetime_order_count, r.lifetime_units, r.lifetime_order_value,
           r.first_order_date, r.most_recent_order_date
    FROM stg_customers c LEFT JOIN int_customer_orders r ON c.customer_key = r.customer_key),
dim_products AS (
    SELECT p.product_key, p.product_name, p.brand, p.category, p.department, p.sku, p.cost,
           p.retail_price, p.retail_price - p.cost AS list_margin, p.distribution_center_key,
           c.distribution_center_name
    FROM stg_products p
    LEFT JOIN stg_distribution_centers c ON p.distribution_center_key = c.distribution_center_key),
dim_distribution_centers AS (
    SELECT distribution_center_key, distribution_center_name, latitude, longitude
    FROM stg_distribution_centers),
observed_dates AS (
    SELECT order_date AS d FROM stg_orders
    UNION SELECT order_date FROM stg_order_items
    UNION SELECT CAST(shipped_at AS DATE) FROM stg_order_items
    UNION SELECT CAST(delivered_at AS DATE) FROM stg_order_items),
dim_dates AS (
    SELECT {calendar_sql("d")} FROM observed_dates WHERE d IS NOT NULL),
order_rollup AS (
    SELECT order_key, count(*) AS item_count,
           CAST(sum(sale_price) AS DECIMAL(22,2)) AS total_revenue,
           CAST(sum(gross_margin) AS DECIMAL(23,2)) AS total_gross_margin,
           count(*) FILTER (WHERE is_returned) AS returned_item_count
    FROM int_order_items_enriched GROUP BY order_key),
fct_orders AS (
    SELECT o.order_key, o.customer_key, o.order_date, o.order_status, o.num_items,
           o.shipped_at, o.delivered_at, o.returned_at, r.item_count, r.total_revenue,
           r.total_gross_margin, r.returned_item_count
    FROM stg_orders o LEFT JOIN order_rollup r ON o.order_key = r.order_key),
mart_revenue_by_segment AS ({segment_mart_sql("fct_order_items", "dim_customers")}),
mart_product_category_margin AS ({category_mart_sql("fct_order_items")})"""


def calendar_sql(d: str) -> str:
    """Calendar attributes in SQL: Sunday is day 1, names are English."""
    return f"""{d} AS date_key, {d} AS calendar_date, CAST(year({d}) AS BIGINT) AS year,
           CAST(quarter({d}) AS BIGINT) AS quarter, CAST(month({d}) AS BIGINT) AS month,
           strftime({d}, '%B') AS month_name, CAST(day({d}) AS BIGINT) AS day_of_month,
           CAST(dayofweek({d}) + 1 AS BIGINT) AS day_of_week, strftime({d}, '%a') AS day_name,
           dayofweek({d}) IN (0, 6) AS is_weekend"""


def rounded_sql(n: str, d: str, places: int) -> str:
    """round(n / d, places), ties away from zero, computed on whole numbers."""
    p = 10**places
    return (
        f"CASE WHEN ({d}) = 0 THEN NULL ELSE CAST(sign({n}) * sign({d}) * "
        f"((2 * abs({n}) * {p} + abs({d})) // (2 * abs({d}))) AS DOUBLE) / {p} END"
    )


def cents_sql(x: str) -> str:
    return f"CAST(({x}) * 100 AS HUGEINT)"


def segment_mart_sql(fact: str, customers: str) -> str:
    return f"""
    SELECT c.traffic_source, c.country, count(DISTINCT f.order_key) AS order_count,
           count(*) AS units_sold, CAST(sum(f.sale_price) AS DECIMAL(22,2)) AS total_revenue,
           CAST(sum(f.gross_margin) AS DECIMAL(23,2)) AS total_gross_margin,
           {rounded_sql(cents_sql("sum(f.sale_price)"), "count(DISTINCT f.order_key) * 100", 2)}
               AS avg_order_value
    FROM {fact} f JOIN {customers} c ON f.customer_key = c.customer_key
    GROUP BY c.traffic_source, c.country"""


def category_mart_sql(fact: str) -> str:
    return f"""
    SELECT department, category, count(*) AS units_sold,
           CAST(sum(sale_price) AS DECIMAL(22,2)) AS total_revenue,
           CAST(sum(gross_margin) AS DECIMAL(23,2)) AS total_gross_margin,
           {rounded_sql(cents_sql("sum(gross_margin)"), cents_sql("sum(sale_price)"), 4)}
               AS gross_margin_pct,
           count(*) FILTER (WHERE is_returned) AS units_returned,
           {rounded_sql("count(*) FILTER (WHERE is_returned)", "count(*)", 4)} AS return_rate
    FROM {fact} GROUP BY department, category"""


# The order-item source after every later extract: the latest read of each
# changed item replaces its rows.
CURRENT_ITEMS_CTE = """
latest_changes AS (
    SELECT DISTINCT id, order_id, user_id, product_id, inventory_item_id, status, sale_price,
           created_at, shipped_at, delivered_at, returned_at
    FROM order_item_changes ch
    WHERE extracted_at = (SELECT max(extracted_at) FROM order_item_changes x WHERE x.id = ch.id)),
item_source_current AS (
    SELECT * FROM order_items WHERE id NOT IN (SELECT id FROM latest_changes)
    UNION ALL SELECT * FROM latest_changes)"""


def with_models(body: str, items: str = "order_items", extra: str = "") -> str:
    """A full statement: the current-source and model CTEs, ``extra`` CTEs, then ``body``."""
    more = f",{extra}" if extra else ""
    return f"WITH {CURRENT_ITEMS_CTE},{model_ctes(items)}{more}\n{body}"
