"""Whole builds: targets, tests that skip downstream models, and promotion."""

from __future__ import annotations

import pytest

from shelfwise.plans import warehouse
from shelfwise.sources.storage import TableStore, job_folder
from tests.fixture_tables import ITEMS, ORDERS, PRODUCTS, d, item, t, write_shop


def clean_shop(spark, products=PRODUCTS):
    """The small shop without its planted orphans and unknown product."""
    orders = [o if o[0] != 103 else (103, 3) + o[2:] for o in ORDERS]
    items = [r for r in ITEMS if r[0] not in (3, 5, 6)] + [
        item(6, 103, 3, 10, "Shipped", "12.00", t(1, 10, 12), t(1, 12, 8))
    ]
    return write_shop(spark, items=items, orders=orders, products=products)


def test_build_writes_every_model_to_its_target(spark):
    location = clean_shop(spark)
    target = job_folder(spark, "test_build")
    counts = {r["table_name"]: r["row_count"] for r in warehouse.build_warehouse(spark, location, target).collect()}
    assert counts["fct_order_items"] == 4 and counts["stg_order_items"] == 4
    assert counts["fct_orders"] == 4 and counts["dim_customers"] == 3
    store = TableStore(spark, target)
    assert all(store.exists(n) for n in warehouse.STORED)
    again = {r["table_name"]: r["row_count"] for r in warehouse.build_warehouse(spark, location, target).collect()}
    assert again == counts


def test_a_failing_test_skips_every_downstream_model(spark):
    location = write_shop(spark)
    target = job_folder(spark, "test_build_and_test")
    outcome = warehouse.build_and_test_into(spark, location, target)
    status = {(r[0], r[1], r[2]): r[3] for r in outcome.rows}
    assert status[("stg_orders", "customer_key", "relationships")] == "fail"
    assert status[("stg_order_items", "order_key", "relationships")] == "fail"
    assert status[("dim_products", "product_key", "unique")] == "pass"
    for model in ("dim_customers", "dim_dates", "fct_orders", "fct_order_items", "mart_revenue_by_segment"):
        assert {s for (m, _, _), s in status.items() if m == model} == {"skipped"}
    store = TableStore(spark, target)
    assert store.exists("dim_products") and not store.exists("fct_order_items")
    assert not outcome.ok


def test_promotion_only_when_nothing_fails(spark):
    root = job_folder(spark, "test_gate")
    dirty = warehouse.release(spark, write_shop(spark), f"{root}/a/dev", f"{root}/a/prod")
    assert dirty.tests_failed > 0 and not dirty.promoted
    assert not TableStore(spark, f"{root}/a/prod").exists("dim_products")
    clean = warehouse.release(spark, clean_shop(spark), f"{root}/b/dev", f"{root}/b/prod")
    assert (clean.tests_failed, clean.tests_skipped, clean.checks_failed, clean.promoted) == (0, 0, 0, True)
    prod = TableStore(spark, f"{root}/b/prod")
    assert prod.read("fct_order_items").count() == 4 and prod.exists("mart_revenue_by_segment")


def test_a_second_tested_build_keeps_the_costs_items_were_loaded_with(spark):
    target = job_folder(spark, "test_continued_build")
    assert warehouse.build_and_test_into(spark, clean_shop(spark), target).ok
    before = sorted(tuple(r) for r in TableStore(spark, target).read("fct_order_items").select("order_item_key", "unit_cost").collect())
    dearer = [p[:6] + (p[6] + d("1.00"),) + p[7:] for p in PRODUCTS]
    assert warehouse.build_and_test_into(spark, clean_shop(spark, dearer), target).ok
    store = TableStore(spark, target)
    after = sorted(tuple(r) for r in store.read("fct_order_items").select("order_item_key", "unit_cost").collect())
    assert after == before
    assert store.read("dim_products").where("product_key = 10").first()["cost"] == d("5.00")


def test_a_promotion_that_fails_half_way_leaves_prod_unchanged(spark, monkeypatch):
    root = job_folder(spark, "test_half_promotion")
    stage = TableStore.stage

    def failing(self, df, name, *rest):
        if self.root.endswith("prod") and name == "mart_revenue_by_segment":
            raise OSError("disk full")
        return stage(self, df, name, *rest)

    monkeypatch.setattr(TableStore, "stage", failing)
    with pytest.raises(OSError):
        warehouse.release(spark, clean_shop(spark), f"{root}/dev", f"{root}/prod")
    prod = TableStore(spark, f"{root}/prod")
    assert not any(prod.exists(name) for name in warehouse.STORED)


def test_tests_that_run_in_the_build_count_as_in_the_report(spark, data_root):
    import os

    from shelfwise.plans import checks

    location = os.path.join(data_root, "odd")
    report = {(r["model"], r["column_name"], r["test"]): r["failures"] for r in checks.dq_test_report(spark, location).collect()}
    outcome = warehouse.build_and_test_into(spark, location, job_folder(spark, "test_build_counts"))
    ran = {(r[0], r[1], r[2]): r[4] for r in outcome.rows if r[3] != "skipped"}
    assert ran and all(report[k] == v for k, v in ran.items())
    assert len(outcome.rows) == len(report) == 39
