"""Streaming jobs: results after the whole feed, and restarts from the checkpoint."""

from __future__ import annotations

import os
import tempfile

import pytest

from pyspark.sql import functions as F

from shelfwise.plans import loads
from shelfwise.sources.storage import job_folder
from shelfwise.sources.tables import read_source
from shelfwise.streaming.daily_revenue import DailyRevenueStream
from shelfwise.streaming.item_changes import ChangeFeedUpsert
from tests.fixture_tables import ITEMS, item, t, write_shop
from tests.helpers import assert_same_rows


def split_feed(spark, source: str, name: str, key: str) -> str:
    """A copy of ``source`` whose ``name`` table is a folder of several files, newest first."""
    target = tempfile.mkdtemp(prefix="shelfwise-feed-")
    for f in os.listdir(source):
        if f.endswith(".parquet") and f != f"{name}.parquet":
            os.symlink(os.path.join(source, f), os.path.join(target, f))
    df = read_source(spark, source, name)
    folder = os.path.join(target, f"{name}.parquet")
    values = sorted({r[0] for r in df.select(key).distinct().collect() if r[0] is not None}, reverse=True)
    for v in values:
        df.where(F.col(key) == v).coalesce(1).write.mode("append").parquet(folder)
    df.where(F.col(key).isNull()).coalesce(1).write.mode("append").parquet(folder)
    return target


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def feed_source(request, data_root):
    return os.path.join(data_root, request.param)


def test_change_feed_in_reverse_order_and_small_batches_equals_the_batch_upsert(spark, feed_source):
    small = feed_source
    location = split_feed(spark, small, "order_item_changes", "extracted_at")
    job = ChangeFeedUpsert(spark, location, job_folder(spark, "test_stream_upsert"))
    got = job.run(files_per_trigger=1)
    expected = loads.incremental_upsert(spark, small)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()])


def test_change_feed_restart_neither_skips_nor_reapplies(spark, small):
    location = split_feed(spark, small, "order_item_changes", "extracted_at")
    state = job_folder(spark, "test_stream_restart")
    ChangeFeedUpsert(spark, location, state).run(files_per_trigger=1)
    again = ChangeFeedUpsert(spark, location, state).run(files_per_trigger=1)
    expected = loads.incremental_upsert(spark, small)
    assert_same_rows([tuple(r) for r in again.collect()], [tuple(r) for r in expected.collect()])


def test_a_small_batch_leaves_the_files_of_other_months(spark):
    # Made-up feed: item 2 of January 2024 comes back; the item of March is not named.
    march = item(20, 100, 1, 10, "Complete", "5.00", t(3, 3))
    change = (t(4, 1), *item(2, 100, 1, 11, "Returned", "80.01", t(1, 6, 0, 10)))
    job = ChangeFeedUpsert(spark, write_shop(spark, items=[*ITEMS, march], changes=[change]), job_folder(spark, "test_stream_months"))
    job.run()
    first, last = (v["note"]["parts"] for v in job.store.history("fct_order_items"))
    assert last["2024-03"] == first["2024-03"] and last["2024-01"] != first["2024-01"]
    assert job.job.fact().where("order_item_key = 2").first()["item_status"] == "Returned"


def test_daily_totals_survive_a_restart_without_double_counting(spark, small):
    state = job_folder(spark, "test_daily_restart")
    first = DailyRevenueStream(spark, small, state).run()
    second = DailyRevenueStream(spark, small, state).run()
    assert_same_rows([tuple(r) for r in second.collect()], [tuple(r) for r in first.collect()])
    items = read_source(spark, small, "order_items")
    assert second.agg(F.sum("units")).collect()[0][0] == items.count()
