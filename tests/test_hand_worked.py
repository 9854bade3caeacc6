"""The small shop's models, marts and checks against hand-worked results."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from shelfwise.plans import checks, core
from tests.fixture_tables import write_shop


@pytest.fixture(scope="module")
def shop(spark):
    return write_shop(spark)


def rows_by(df, key):
    return {r[key]: r for r in df.collect()}


def test_item_fact_drops_orphans_and_keeps_unknown_products(spark, shop):
    fact = rows_by(core.fct_order_items(spark, shop), "order_item_key")
    assert sorted(fact) == [1, 2, 3, 4, 6]
    margins = {k: r["gross_margin"] for k, r in fact.items()}
    assert margins == {1: Decimal("6.00"), 2: Decimal("50.01"), 3: None, 4: Decimal("-1.00"), 6: Decimal("8.00")}
    assert [k for k, r in fact.items() if r["is_returned"]] == [2]
    assert fact[2]["order_date"] == dt.date(2024, 1, 6)
    assert fact[3]["category"] is None and fact[3]["sale_price"] == Decimal("5.00")


def test_customer_dimension_counts_orphans_and_gives_null_without_activity(spark, shop):
    dim = rows_by(core.dim_customers(spark, shop), "customer_key")
    measures = {
        k: (r["lifetime_order_count"], r["lifetime_units"], r["lifetime_order_value"],
            r["first_order_date"], r["most_recent_order_date"])
        for k, r in dim.items()
    }
    assert measures[1] == (2, 3, Decimal("97.01"), dt.date(2024, 1, 5), dt.date(2024, 1, 9))
    assert measures[2] == (1, 2, Decimal("5.00"), dt.date(2024, 1, 7), dt.date(2024, 1, 7))
    assert measures[3] == (None, None, None, None, None)


def test_product_dimension_margin_and_center(spark, shop):
    dim = rows_by(core.dim_products(spark, shop), "product_key")
    assert [dim[k]["list_margin"] for k in (10, 11, 12)] == [Decimal("6.00"), Decimal("50.00"), Decimal("1.00")]
    assert [dim[k]["distribution_center_name"] for k in (10, 11, 12)] == ["North", None, "South"]


def test_date_dimension_has_observed_dates_only(spark, shop):
    dates = rows_by(core.dim_dates(spark, shop), "date_key")
    expected = [dt.date(2024, 1, d) for d in (5, 6, 7, 8, 9, 10, 12)]
    assert sorted(dates) == expected
    sat, sun = dates[dt.date(2024, 1, 6)], dates[dt.date(2024, 1, 7)]
    assert (sat["day_name"], sat["day_of_week"], sat["is_weekend"]) == ("Sat", 7, True)
    assert (sun["day_name"], sun["day_of_week"], sun["is_weekend"]) == ("Sun", 1, True)
    assert dates[dt.date(2024, 1, 5)]["month_name"] == "January"
    spine = core.dim_dates_spine(spark, shop).collect()
    assert len(spine) == 8
    assert [r["date_key"] for r in spine if not r["is_observed"]] == [dt.date(2024, 1, 11)]


def test_order_fact_rolls_up_items(spark, shop):
    fact = rows_by(core.fct_orders(spark, shop), "order_key")
    got = {k: (r["item_count"], r["total_revenue"], r["total_gross_margin"], r["returned_item_count"])
           for k, r in fact.items()}
    assert got == {
        100: (2, Decimal("90.01"), Decimal("56.01"), 1),
        101: (2, Decimal("5.00"), Decimal("-1.00"), 0),
        102: (None, None, None, None),
        103: (1, Decimal("12.00"), Decimal("8.00"), 0),
    }


def test_segment_mart_drops_unknown_customers_and_rounds_half_up(spark, shop):
    rows = [tuple(r) for r in core.mart_revenue_by_segment(spark, shop).collect()]
    assert rows == [("Search", "US", 2, 4, Decimal("95.01"), Decimal("55.01"), 47.51)]


def test_category_mart(spark, shop):
    rows = {(r[0], r[1]): tuple(r)[2:] for r in core.mart_product_category_margin(spark, shop).collect()}
    assert rows == {
        ("Men", "Tops"): (2, Decimal("22.00"), Decimal("14.00"), 0.6364, 0, 0.0),
        ("Women", "Outer"): (1, Decimal("80.01"), Decimal("50.01"), 0.625, 1, 1.0),
        ("Women", "Gifts"): (1, Decimal("0.00"), Decimal("-1.00"), None, 0, 0.0),
        (None, None): (1, Decimal("5.00"), None, None, 0, 0.0),
    }


def test_revenue_tieout_laws(spark, shop):
    (row,) = core.mart_revenue_tieout(spark, shop).collect()
    assert row["category_mart_revenue"] == row["fact_revenue"] == Decimal("107.01")
    assert row["segment_mart_revenue"] + row["unmatched_customer_revenue"] == row["fact_revenue"]
    assert row["unmatched_customer_revenue"] == Decimal("12.00")


def test_declared_tests_find_the_planted_orphans(spark, shop):
    report = checks.dq_test_report(spark, shop).collect()
    assert len(report) == 39
    failing = sorted((r["model"], r["column_name"], r["test"], r["failures"]) for r in report if r["status"] == "fail")
    assert failing == [
        ("fct_order_items", "product_key", "relationships", 1),
        ("fct_orders", "customer_key", "relationships", 1),
        ("stg_order_items", "order_key", "relationships", 1),
        ("stg_orders", "customer_key", "relationships", 1),
    ]


def test_reconciliation_values(spark, shop):
    got = {r["check"]: (r["value"], r["status"]) for r in checks.recon_report(spark, shop).collect()}
    assert got == {
        "item_row_delta": (-1, "FAIL"),
        "order_row_delta": (0, "OK"),
        "orphan_items": (0, "OK"),
        "null_sale_price": (0, "OK"),
    }


def test_revenue_by_any_customer_dimension(spark, shop):
    from pyspark.sql import functions as F

    from shelfwise.operators.marts import revenue_by
    from shelfwise.plans.models import Models

    m = Models(spark, shop)
    rows = {
        r["band"]: (r["order_count"], r["units_sold"], r["total_revenue"])
        for r in revenue_by(m.fct_order_items, m.dim_customers, (F.col("age") >= 40).alias("band")).collect()
    }
    assert rows == {False: (1, 2, Decimal("90.01")), True: (1, 2, Decimal("5.00"))}
