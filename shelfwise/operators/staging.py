"""Staging: each source renamed to warehouse names, one row per source row.

Nothing is filtered, trimmed, re-cased or deduplicated here; repeats, NULLs
and orphan keys flow on, and the data tests report them. Dates are taken from
``TIMESTAMP_NTZ`` values, so they never shift with the session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.sources.tables import source_path

STAGED_ITEM_COLUMNS = [
    "order_item_key",
    "order_key",
    "customer_key",
    "product_key",
    "inventory_item_id",
    "item_status",
    "sale_price",
    "item_created_at",
    "order_date",
    "shipped_at",
    "delivered_at",
    "returned_at",
]


# The source behind each staged table, and its columns as SQL expressions. The
# table functions and the views share them.
STAGED_TABLES = {
    "stg_customers": (
        "shop_users",
        ["id AS customer_key", "first_name", "last_name", "email", "age", "gender", "city", "state",
         "postal_code", "country", "traffic_source", "created_at AS customer_created_at"],
    ),
    "stg_orders": (
        "shop_orders",
        ["order_id AS order_key", "user_id AS customer_key", "status AS order_status",
         "num_of_item AS num_items", "created_at AS order_created_at", "to_date(created_at) AS order_date",
         "shipped_at", "delivered_at", "returned_at"],
    ),
    "stg_order_items": (
        "order_items",
        ["id AS order_item_key", "order_id AS order_key", "user_id AS customer_key",
         "product_id AS product_key", "inventory_item_id", "status AS item_status", "sale_price",
         "created_at AS item_created_at", "to_date(created_at) AS order_date",
         "shipped_at", "delivered_at", "returned_at"],
    ),
    "stg_products": (
        "products",
        ["id AS product_key", "name AS product_name", "brand", "category", "department", "sku", "cost",
         "retail_price", "distribution_center_id AS distribution_center_key"],
    ),
    "stg_distribution_centers": (
        "distribution_centers",
        ["id AS distribution_center_key", "name AS distribution_center_name", "latitude", "longitude"],
    ),
}


def _staged(source: DataFrame, name: str) -> DataFrame:
    return source.selectExpr(*STAGED_TABLES[name][1])


def stg_customers(users: DataFrame) -> DataFrame:
    return _staged(users, "stg_customers")


def stg_orders(orders: DataFrame) -> DataFrame:
    return _staged(orders, "stg_orders")


def stg_order_items(items: DataFrame) -> DataFrame:
    """Staged items; ``order_date`` is the date of the item's own creation."""
    return _staged(items, "stg_order_items")


def stg_products(products: DataFrame) -> DataFrame:
    return _staged(products, "stg_products")


def stg_distribution_centers(centers: DataFrame) -> DataFrame:
    return _staged(centers, "stg_distribution_centers")


def stage_all(sources: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The five staged tables from the five build sources."""
    return {
        "stg_customers": stg_customers(sources["shop_users"]),
        "stg_orders": stg_orders(sources["shop_orders"]),
        "stg_order_items": stg_order_items(sources["order_items"]),
        "stg_products": stg_products(sources["products"]),
        "stg_distribution_centers": stg_distribution_centers(sources["distribution_centers"]),
    }


def publish_view(spark: SparkSession, location: str, name: str) -> str:
    """Define a staged table as a temporary view over its source; nothing is stored.

    The view is SQL text over the source's path, so each query lists the files
    anew and sees those that arrived since.
    """
    source, columns = STAGED_TABLES[name]
    path = source_path(location, source).replace("`", "``")
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS SELECT {', '.join(columns)} FROM parquet.`{path}`")
    return name


def publish_views(spark: SparkSession, location: str) -> list[str]:
    """Define every staged table as a temporary view under its own name."""
    return [publish_view(spark, location, name) for name in STAGED_TABLES]
