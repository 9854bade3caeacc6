"""A small shop, built row by row, whose expected results are worked by hand.

All names, ids and amounts here are made up for the tests. The rows cover the
cases that are easy to get wrong: a returned item whose status says
Complete, an item created after midnight of its order, an unknown product, a
zero price, an item of an unknown order and an order of an unknown customer.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import SparkSession

from shelfwise.sources.tables import source_schema


def t(month: int, day: int, hour: int = 0, minute: int = 0) -> dt.datetime:
    return dt.datetime(2024, month, day, hour, minute)


def d(x: str) -> Decimal:
    return Decimal(x)


CENTERS = [(1, "North", 40.0, -100.0), (2, "South", 30.0, -90.0)]

USERS = [
    (1, "Ann", "Lee", "ann@example.com", 30, "M", "Town", "ST", "01234", "US", "Search", t(1, 1)),
    (2, "Bo", "Kim", "bo@example.com", 41, "F", "Town", "ST", "01234", "US", "Search", t(1, 1)),
    (3, "Cy", "Ng", "cy@example.com", 25, "F", "Stadt", "BY", "80331", "DE", "Email", t(1, 1)),
]

PRODUCTS = [
    (10, "Tee", "BrandA", "Tops", "Men", "a" * 32, d("4.00"), d("10.00"), 1),
    (11, "Coat", "BrandB", "Outer", "Women", "b" * 32, d("30.00"), d("80.00"), 9),
    (12, "Card", "BrandC", "Gifts", "Women", "c" * 32, d("1.00"), d("2.00"), 2),
]

ORDERS = [
    (100, 1, "Complete", 2, t(1, 5, 23, 30), t(1, 6, 8), t(1, 8, 8), None),
    (101, 2, "Cancelled", 2, t(1, 7, 9), None, None, None),
    (102, 2, "Processing", 1, t(1, 10, 9), None, None, None),
    (103, 77, "Shipped", 1, t(1, 10, 12), t(1, 15, 8), None, None),
]


def item(i, order, user, product, status, price, created, shipped=None, delivered=None, returned=None):
    return (i, order, user, product, 1000 + i, status, d(price), created, shipped, delivered, returned)


ITEMS = [
    item(1, 100, 1, 10, "Complete", "10.00", t(1, 5, 23, 30), t(1, 6, 8), t(1, 8, 8)),
    item(2, 100, 1, 11, "Complete", "80.01", t(1, 6, 0, 10), t(1, 6, 8), t(1, 8, 8), t(1, 20, 8)),
    item(3, 101, 2, 99, "Cancelled", "5.00", t(1, 7, 9)),
    item(4, 101, 2, 12, "Cancelled", "0.00", t(1, 7, 9)),
    item(5, 999, 1, 10, "Processing", "7.00", t(1, 9, 9)),
    item(6, 103, 77, 10, "Shipped", "12.00", t(1, 10, 12), t(1, 12, 8)),
]


def write_shop(
    spark: SparkSession,
    items=ITEMS,
    products=PRODUCTS,
    orders=ORDERS,
    users=USERS,
    centers=CENTERS,
    changes=(),
    extracts=(),
) -> str:
    """Write the tables as Parquet sources under a new folder and return it."""
    location = tempfile.mkdtemp(prefix="shelfwise-shop-")
    tables = {
        "distribution_centers": centers,
        "shop_users": users,
        "products": products,
        "shop_orders": orders,
        "order_items": items,
        "order_item_changes": list(changes),
        "product_extracts": list(extracts),
    }
    for name, rows in tables.items():
        df = spark.createDataFrame(list(rows), source_schema(name)).coalesce(1)
        df.write.parquet(os.path.join(location, f"{name}.parquet"))
    return location
