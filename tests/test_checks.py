"""Checks on planted faults and on approximate counts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from shelfwise.plans import checks, core
from tests.fixture_tables import ITEMS, ORDERS, item, t, write_shop


def test_quarantine_lists_every_reason_in_order(spark):
    rows = ITEMS + [
        ITEMS[0],
        item(20, None, None, None, "Complete", "1.00", t(1, 9)),
    ]
    location = write_shop(spark, items=rows)
    got = {(r["order_item_key"], tuple(r["reasons"])) for r in checks.quarantine_bad_items(spark, location).collect()}
    assert got == {
        (1, ("duplicate_order_item_key",)),
        (5, ("unknown_order",)),
        (20, ("null_order_key", "null_product_key", "null_customer_key")),
    }


def test_not_null_reports_each_null_column_of_each_row(spark):
    rows = ITEMS + [item(20, None, None, 10, "Complete", "1.00", t(1, 9))] * 2
    location = write_shop(spark, items=rows)
    got = sorted((r["column_name"], r["order_item_key"]) for r in checks.dq_not_null(spark, location).collect())
    assert got == [("customer_key", 20)] * 2 + [("order_key", 20)] * 2


def test_accepted_values_are_case_sensitive(spark):
    orders = ORDERS + [(104, 1, "complete", 1, t(1, 11), None, None, None), (105, 1, None, 1, t(1, 11), None, None, None)]
    location = write_shop(spark, orders=orders)
    assert [tuple(r) for r in checks.dq_accepted_values(spark, location).collect()] == [("complete", 1)]


def test_approximate_counts_stay_within_five_percent(spark, data_root):
    location = os.path.join(data_root, "sf0.01")
    approx = {(r[0], r[1]): r["approx_customers"] for r in core.approx_customers_by_category(spark, location).collect()}
    exact = {
        (r[0], r[1]): r["exact"]
        for r in core.fct_order_items(spark, location)
        .groupBy("department", "category")
        .agg(F.countDistinct("customer_key").alias("exact"))
        .collect()
    }
    assert approx.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v, k
    seg_approx = {(r[0], r[1]): r for r in core.approx_orders_by_segment(spark, location).collect()}
    seg_exact = {(r[0], r[1]): r for r in core.mart_revenue_by_segment(spark, location).collect()}
    assert seg_approx.keys() == seg_exact.keys()
    for k, r in seg_exact.items():
        assert abs(seg_approx[k]["approx_order_count"] - r["order_count"]) <= 0.05 * r["order_count"], k
        assert (seg_approx[k]["units_sold"], seg_approx[k]["total_revenue"]) == (r["units_sold"], r["total_revenue"])
