"""The scheduled incremental replay against a direct pandas re-computation."""

from __future__ import annotations

import os
import re
from decimal import Decimal

import pandas as pd
import pytest

from shelfwise.plans import checks, loads
from shelfwise.plans.loads import ItemFactJob, extract_times
from shelfwise.sources.storage import job_folder

FACT = [
    "order_item_key", "order_key", "customer_key", "product_key", "category", "department",
    "distribution_center_key", "item_status", "order_date", "item_created_at", "shipped_at",
    "delivered_at", "returned_at", "is_returned", "sale_price", "unit_cost", "gross_margin",
]
RAW = ["id", "order_id", "user_id", "product_id", "inventory_item_id", "status", "sale_price",
       "created_at", "shipped_at", "delivered_at", "returned_at"]


def read(location, name):
    return pd.read_parquet(os.path.join(location, f"{name}.parquet"))


def enrich(items, orders, products):
    o = orders[["order_id", "status"]].dropna(subset=["order_id"]).rename(columns={"status": "order_status"})
    p = products.rename(columns={"id": "product_id", "distribution_center_id": "distribution_center_key"})
    j = items.dropna(subset=["order_id"]).merge(o, on="order_id", how="inner")
    j = j.merge(p[["product_id", "category", "department", "cost", "distribution_center_key"]],
                on="product_id", how="left")
    return pd.DataFrame({
        "order_item_key": j["id"], "order_key": j["order_id"], "customer_key": j["user_id"],
        "product_key": j["product_id"], "category": j["category"], "department": j["department"],
        "distribution_center_key": j["distribution_center_key"], "item_status": j["status"],
        "order_date": j["created_at"].dt.date, "item_created_at": j["created_at"],
        "shipped_at": j["shipped_at"], "delivered_at": j["delivered_at"], "returned_at": j["returned_at"],
        "is_returned": j["returned_at"].notna(), "sale_price": j["sale_price"], "unit_cost": j["cost"],
        "gross_margin": [None if (a is None or b is None or pd.isna(a) or pd.isna(b)) else a - b
                         for a, b in zip(j["sale_price"], j["cost"], strict=True)],
    })


def overlay(items, changes):
    if changes.empty:
        return items
    latest = changes[changes["extracted_at"] == changes.groupby("id")["extracted_at"].transform("max")]
    latest = latest[RAW].drop_duplicates()
    return pd.concat([items[~items["id"].isin(latest["id"])], latest], ignore_index=True)


def brute_force_replay(location):
    items, orders, products = read(location, "order_items"), read(location, "shop_orders"), read(location, "products")
    changes = read(location, "order_item_changes")
    fact = enrich(items, orders, products)
    log = []
    for when in sorted(changes["extracted_at"].dropna().unique()):
        source = overlay(items, changes[changes["extracted_at"] <= when])
        mark = fact["item_created_at"].max()
        mark = pd.Timestamp("1900-01-01") if pd.isna(mark) else mark
        fresh = source[source["created_at"] > mark]
        batch = enrich(fresh, orders, products).astype(str).drop_duplicates()
        batch_keys = set(batch["order_item_key"])
        hit = set(fact["order_item_key"].astype(str)) & batch_keys
        keyed = fact["order_item_key"].astype(str).isin(batch_keys)
        rows = batch.set_index("order_item_key")
        replaced = rows.loc[fact.loc[keyed, "order_item_key"].astype(str)].reset_index()
        inserted = batch[~batch["order_item_key"].isin(hit)]
        kept = fact[~keyed].astype(str)
        new_fact = pd.concat([kept, replaced[kept.columns], inserted[kept.columns]], ignore_index=True)
        log.append((len(batch), len(hit), len(batch_keys - hit), when, mark))
        fact = enrich_back(new_fact, fact)
    return fact.astype(str), log


def enrich_back(as_text, typed):
    """Bring the text rows back to typed columns for the next run's mark."""
    out = as_text.copy()
    out["item_created_at"] = pd.to_datetime(out["item_created_at"].replace({"NaT": None, "None": None}))
    return out


def spark_rows(df):
    pdf = df.toPandas()[FACT]
    return pdf.astype(str)


def _cell(v: str) -> str:
    if v in ("NaT", "nan", "<NA>", "None"):
        return "None"
    if re.fullmatch(r"-?\d+\.0", v):
        return v[:-2]
    return v


def canon(pdf):
    return sorted(tuple(_cell(str(v)) for v in row) for row in pdf.astype(str).to_numpy().tolist())


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def location(request, data_root):
    return os.path.join(data_root, request.param)


def test_replay_matches_brute_force(spark, location):
    expected, expected_log = brute_force_replay(location)
    job = ItemFactJob(spark, location, job_folder(spark, "test_replay"))
    got = job.replay()
    assert canon(spark_rows(got)) == canon(expected)
    runs = job.run_log().orderBy("extracted_at").collect()
    log = [(r["batch_rows"], r["keys_replaced"], r["keys_inserted"]) for r in runs]
    assert log == [e[:3] for e in expected_log]
    assert [pd.Timestamp(r["mark_before"]) for r in runs] == [pd.Timestamp(e[4]) for e in expected_log]
    assert all(a["mark_after"] == b["mark_before"] for a, b in zip(runs, runs[1:]))


def test_restart_ends_where_an_unbroken_schedule_ends(spark, location):
    state = job_folder(spark, "test_restart")
    first = ItemFactJob(spark, location, state)
    first.build_full()
    times = extract_times(first.changes)
    first.run(first.current_items(times[0]), times[0])
    first.stage_run(first.current_items(times[1]), times[1])
    resumed = ItemFactJob(spark, location, state)
    resumed.replay(times)
    resumed.run(resumed.current_items(times[-1]), times[-1])
    unbroken = loads.item_fact_incremental_replay(spark, location)
    assert canon(spark_rows(resumed.fact())) == canon(spark_rows(unbroken))


def test_qa_audit_counts_against_the_replayed_state(spark, location):
    got = {r["check"]: r["value"] for r in checks.qa_audit(spark, location).collect()}
    expected, _ = brute_force_replay(location)
    current = overlay(read(location, "order_items"), read(location, "order_item_changes"))
    assert got["item_row_delta"] == len(expected) - len(current)
    assert got["null_sale_price"] == int((expected["sale_price"].isin(["None", "nan"])).sum())
    assert set(got) == {"item_row_delta", "order_row_delta", "orphan_items", "null_sale_price"}


def test_skipped_rows_follow_the_mark_of_each_run(spark, location):
    _, log = brute_force_replay(location)
    changes = read(location, "order_item_changes")[["extracted_at", "id", "created_at"]].drop_duplicates()
    expected = {}
    for *_, when, mark in log:
        rows = changes[changes["extracted_at"] == when]
        for reason, part in [
            ("undated", rows[rows["created_at"].isna()]),
            ("late", rows[rows["created_at"] < mark]),
            ("tied", rows[rows["created_at"] == mark]),
        ]:
            if len(part):
                expected[(pd.Timestamp(when), reason)] = (len(part), part["id"].nunique())
    got = {
        (pd.Timestamp(r["extracted_at"]), r["reason"]): (r["rows"], r["items"])
        for r in loads.incremental_skipped_rows(spark, location).collect()
    }
    assert got == expected


def test_category_mart_after_replay_adds_up_to_the_replayed_fact(spark, location):
    expected, _ = brute_force_replay(location)
    rows = loads.category_margin_after_replay(spark, location).collect()
    assert sum(r["units_sold"] for r in rows) == len(expected)
    prices = [Decimal(v) for v in expected["sale_price"] if v not in ("None", "nan")]
    assert sum(r["total_revenue"] or 0 for r in rows) == sum(prices)
    returned = int((expected["is_returned"] == "True").sum())
    assert sum(r["units_returned"] for r in rows) == returned
