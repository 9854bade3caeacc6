"""The incremental item-fact load on the small shop, run by run."""

from __future__ import annotations

from collections import Counter

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from shelfwise.operators import incremental
from shelfwise.plans.loads import ItemFactJob
from shelfwise.sources.storage import job_folder
from shelfwise.sources.tables import read_source
from tests.fixture_tables import ITEMS, PRODUCTS, d, item, t, write_shop
from tests.helpers import assert_same_rows


def next_source_items():
    """The source after changes: new, tied, late and undated items, a return, a re-date, a deletion."""
    changed = {r[0]: r for r in ITEMS}
    changed[1] = changed[1][:10] + (t(1, 25),)
    changed[3] = item(3, 101, 2, 99, "Cancelled", "6.00", t(1, 13))
    del changed[4]
    rows = list(changed.values())
    rows += [
        item(7, 103, 77, 10, "Shipped", "9.00", t(1, 12)),
        item(8, 103, 77, 10, "Shipped", "9.00", t(1, 10, 12)),
        item(9, 103, 77, 10, "Shipped", "9.00", t(1, 8)),
        item(10, 103, 77, 10, "Shipped", "9.00", None),
    ]
    return rows


def keys(df):
    return sorted(r["order_item_key"] for r in df.collect())


@pytest.fixture()
def loaded(spark):
    first = write_shop(spark)
    state = job_folder(spark, "test_incremental")
    job = ItemFactJob(spark, first, state)
    job.build_full()
    products = [p if p[0] != 11 else p[:6] + (d("35.00"),) + p[7:] for p in PRODUCTS]
    second = write_shop(spark, items=next_source_items(), products=products)
    return ItemFactJob(spark, second, state)


def test_run_applies_only_rows_past_the_mark(spark, loaded):
    loaded.run(loaded.sources["order_items"], None)
    fact = {r["order_item_key"]: r for r in loaded.fact().collect()}
    assert sorted(fact) == [1, 2, 3, 4, 6, 7]
    assert fact[1]["returned_at"] is None
    assert fact[3]["sale_price"] == Decimal("6.00") and fact[3]["item_created_at"] == t(1, 13)
    assert fact[2]["unit_cost"] == Decimal("30.00")
    (log,) = loaded.run_log().collect()
    assert log["mark_before"] == t(1, 10, 12)
    assert (log["batch_rows"], log["keys_replaced"], log["keys_inserted"]) == (2, 1, 1)
    assert log["mark_after"] == t(1, 13)


def test_second_run_on_the_same_source_changes_nothing(spark, loaded):
    loaded.run(loaded.sources["order_items"], None)
    before = Counter(tuple(r) for r in loaded.fact().collect())
    loaded.run(loaded.sources["order_items"], None)
    assert Counter(tuple(r) for r in loaded.fact().collect()) == before


def test_a_stopped_run_leaves_the_previous_state(spark, loaded):
    before = Counter(tuple(r) for r in loaded.fact().collect())
    loaded.stage_run(loaded.sources["order_items"], None)
    assert Counter(tuple(r) for r in loaded.fact().collect()) == before


def test_empty_target_takes_every_dated_row(spark):
    location = write_shop(spark, items=next_source_items())
    job = ItemFactJob(spark, location, job_folder(spark, "test_empty_target"))
    job.create_empty()
    job.run(job.sources["order_items"], None)
    assert keys(job.fact()) == [1, 2, 3, 6, 7, 8, 9]


def test_newer_than_uses_a_pushed_down_bound(spark, small):
    items = read_source(spark, small, "order_items")
    plan = incremental.newer_than(items, items, "created_at", dt.datetime(2026, 1, 1))._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(created_at" in plan


def test_upsert_rejects_a_key_with_two_different_rows(spark):
    location = write_shop(spark)
    fact = ItemFactJob(spark, location, job_folder(spark, "test_upsert_conflict")).models().fct_order_items
    one = fact.where("order_item_key = 1")
    other = one.selectExpr("*").withColumn("sale_price", one.sale_price + 1)
    with pytest.raises((PySparkException, Py4JJavaError)):
        incremental.upsert(fact, one.unionByName(other), "order_item_key").collect()


def test_upsert_collapses_exact_repeats_and_replaces_every_copy(spark):
    location = write_shop(spark)
    fact = ItemFactJob(spark, location, job_folder(spark, "test_upsert_repeats")).models().fct_order_items
    doubled = fact.unionByName(fact.where("order_item_key = 1"))
    batch = fact.where("order_item_key = 1").withColumn("item_status", fact.item_status.substr(1, 3))
    out = incremental.upsert(doubled, batch.unionByName(batch), "order_item_key")
    ones = out.where("order_item_key = 1").collect()
    assert len(ones) == 2 and {r["item_status"] for r in ones} == {"Com"}
    assert out.count() == doubled.count()


def test_batch_key_check_reports_only_real_conflicts(spark):
    rows = ITEMS + [ITEMS[0], item(2, 100, 1, 11, "Returned", "80.01", t(1, 6, 0, 10))]
    location = write_shop(spark, items=rows)
    from shelfwise.plans.loads import batch_key_check

    got = [tuple(r) for r in batch_key_check(spark, location).collect()]
    assert got == [(2, 2, 2)]


def test_pure_load_operator_matches_the_stored_job(spark, loaded):
    from shelfwise.operators.incremental import load_item_fact

    previous = loaded.fact()
    expected = load_item_fact(loaded.models().priced_items, previous)
    loaded.run(loaded.sources["order_items"], None)
    assert_same_rows([tuple(r) for r in expected.collect()], [tuple(r) for r in loaded.fact().collect()])
    full = load_item_fact(loaded.models().priced_items, previous, full_refresh=True)
    assert full.count() == loaded.models().fct_order_items.count()


def test_a_run_rewrites_only_the_months_it_touches(spark):
    old = item(20, 100, 1, 10, "Complete", "5.00", dt.datetime(2025, 11, 3))
    moved = item(21, 100, 1, 10, "Complete", "5.00", dt.datetime(2025, 12, 3))
    state = job_folder(spark, "test_touched_months")
    ItemFactJob(spark, write_shop(spark, items=[*ITEMS, old, moved]), state).build_full()
    later = item(21, 100, 1, 10, "Returned", "5.00", dt.datetime(2027, 2, 3))
    job = ItemFactJob(spark, write_shop(spark, items=[*ITEMS, old, later]), state)
    before = job.store.latest("fct_order_items")["note"]["parts"]
    job.run(job.sources["order_items"], None)
    after = job.store.latest("fct_order_items")["note"]["parts"]
    assert set(before) - set(after) == {"2025-12"} and set(after) - set(before) == {"2027-02"}
    assert all(after[month] == before[month] for month in set(before) & set(after))
    assert {r["order_item_key"]: r["item_status"] for r in job.fact().where("order_item_key >= 20").collect()} == {
        20: "Complete", 21: "Returned"}
    assert job.fact().count() == sum(part["rows"] for part in after.values())


def test_an_empty_batch_writes_no_part(spark, loaded):
    loaded.run(loaded.sources["order_items"], None)
    first = loaded.store.latest("fct_order_items")
    loaded.run(loaded.sources["order_items"], None)
    second = loaded.store.latest("fct_order_items")
    assert second["seq"] == first["seq"] + 1
    assert (second["path"], second["note"]["parts"]) == (first["path"], first["note"]["parts"])


def test_a_backfill_repairs_its_window_and_nothing_else(spark):
    """Made-up history: 20 is dated into the window later, 21 out of it, 22 vanishes, 23 is stale outside it."""
    march, june, may = dt.datetime(2025, 3, 5), dt.datetime(2025, 6, 5), dt.datetime(2025, 5, 5)

    def source(*rows):
        return write_shop(spark, items=[item(i, order, 1, 10, status, "5.00", at) for i, order, status, at in rows])

    steady = [(24, 100, "Complete", march), (25, 100, "Complete", may)]
    state = job_folder(spark, "test_backfill")
    first = source((20, 100, "Shipped", june), (21, 100, "Shipped", march), (22, 100, "Shipped", march),
                   (23, 100, "Shipped", june), *steady)
    ItemFactJob(spark, first, state).build_full()
    now = source((20, 100, "Complete", march), (20, 100, "Complete", march), (21, 100, "Complete", june),
                 (23, 100, "Complete", june), (26, 100, "Late", march), (27, 999, "Orphan", march), *steady)
    job = ItemFactJob(spark, now, state)
    before = job.store.latest("fct_order_items")["note"]["parts"]
    job.backfill(job.sources["order_items"], dt.date(2025, 3, 1), dt.date(2025, 5, 31))
    found = sorted((r["order_item_key"], r["item_status"], r["order_date"].month) for r in job.fact().collect())
    assert found == [(20, "Complete", 3), (20, "Complete", 3), (21, "Complete", 6), (23, "Shipped", 6),
                     (24, "Complete", 3), (25, "Complete", 5), (26, "Late", 3)]
    last = job.store.latest("fct_order_items")
    assert last["note"]["parts"]["2025-05"] == before["2025-05"]
    assert last["note"]["parts"]["2025-03"] != before["2025-03"]
    job.backfill(job.sources["order_items"], dt.date(2025, 3, 1), dt.date(2025, 5, 31))
    assert job.store.latest("fct_order_items") == last


def test_a_sync_loads_what_changed_and_keeps_the_cost_of_the_rest(spark):
    state = job_folder(spark, "test_sync")
    ItemFactJob(spark, write_shop(spark), state).sync(ItemFactJob(spark, write_shop(spark), state).sources["order_items"])
    dearer = [p[:6] + (p[6] + d("1.00"),) + p[7:] for p in PRODUCTS]
    job = ItemFactJob(spark, write_shop(spark, items=next_source_items(), products=dearer), state)
    job.sync(job.sources["order_items"])
    fact = {r["order_item_key"]: r for r in job.fact().collect()}
    # 4 is gone; 7 to 10 are new, tied, late and undated; 1 was returned after its creation.
    assert sorted(fact) == [1, 2, 3, 6, 7, 8, 9, 10]
    assert fact[1]["returned_at"] == t(1, 25) and fact[1]["unit_cost"] == Decimal("5.00")
    assert fact[2]["unit_cost"] == Decimal("30.00")
    version = job.store.latest("fct_order_items")
    job.sync(job.sources["order_items"])
    assert job.store.latest("fct_order_items") == version


def test_values_that_move_between_columns_change_the_digest(spark):
    rows = [(1, "a", None), (2, "a", "b"), (2, "a", "b"), (3, "x", "y"), (4, "gone", None)]
    moved = [(1, None, "a"), (2, "a", "b"), (3, "x", "y"), (5, "new", None)]
    now, before = (incremental.row_digests(spark.createDataFrame(r, "id long, a string, b string")) for r in (moved, rows))
    assert sorted(r["id"] for r in incremental.changed_keys(now, before).collect()) == [1, 2, 4, 5]
