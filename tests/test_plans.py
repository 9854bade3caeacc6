"""Plan shape: no Python in the hot path, no cartesian products, pruned scans."""

from __future__ import annotations

import re

import pytest

from shelfwise.operators import incremental
from shelfwise.plans import checks, core, loads
from shelfwise.sources.storage import job_folder
from shelfwise.sources.tables import read_source


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [core.fct_order_items, core.fct_orders, core.mart_revenue_by_segment, core.mart_product_category_margin,
     core.dim_customers, core.dim_dates, loads.incremental_upsert, checks.dq_test_report],
)
def test_no_python_and_no_cartesian_product(spark, small, job):
    plan = physical(job(spark, small))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan


def test_category_mart_reads_only_the_columns_it_needs(spark, small):
    plan = physical(core.mart_product_category_margin(spark, small))
    assert "inventory_item_id" not in plan and "first_name" not in plan


def test_order_fact_reuses_the_order_partitioning(spark, small):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = core.fct_orders(spark, small)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange hashpartitioning(order_key") + plan.count("ReusedExchange") >= 2


@pytest.fixture()
def large_orders(spark):
    """Only tables of at most 5000 bytes are small enough to be broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "5000")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def staged_fact_plans(job, monkeypatch) -> list[str]:
    """The plans of the fact versions that a job writes from now on, added as it writes them."""
    plans, stage = [], job.store.stage

    def record(df, name, *partition_by):
        if name == loads.FACT_TABLE:
            plans.append(physical(df))
        return stage(df, name, *partition_by)

    monkeypatch.setattr(job.store, "stage", record)
    return plans


def test_a_full_build_does_not_shuffle_items_to_their_orders(spark, small, large_orders, monkeypatch):
    job = loads.ItemFactJob(spark, small, job_folder(spark, "test_full_build_plan"))
    plans = staged_fact_plans(job, monkeypatch)
    job.build_full()
    assert len(plans) == 1 and "SortMergeJoin" not in plans[0]
    assert job.fact().count() == core.fct_order_items(spark, small).count()


def test_a_run_leaves_stored_rows_in_their_months(spark, small, monkeypatch):
    job = loads.ItemFactJob(spark, small, job_folder(spark, "test_run_plan"))
    job.build_full()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plans = staged_fact_plans(job, monkeypatch)
        job.run(job.current_items(), None)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(plans) == 1 and re.search("BroadcastHashJoin .*LeftAnti", plans[0])


def test_missed_changes_are_found_with_one_shuffle_of_whole_rows(spark, small):
    plan = physical(loads.incremental_missed_changes(spark, small))
    assert len(re.findall(r"Exchange hashpartitioning\(.*sale_price", plan)) == 1


def test_center_revenue_holds_no_pairs_of_center_and_order_in_memory(spark, small):
    plan = physical(core.revenue_by_center(spark, small))
    assert "HashAggregate" in plan and not re.search(r"HashAggregate\(keys=\[[^\]]*order_key", plan)


def test_changed_items_are_found_with_one_shuffle(spark, small, large_orders):
    now, before = (incremental.row_digests(read_source(spark, small, "order_items")) for _ in range(2))
    assert physical(incremental.changed_keys(now, before)).count("Exchange hashpartitioning") == 1
