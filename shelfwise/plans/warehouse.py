"""Whole-warehouse jobs: build, build with tests, promotion, and stored tables.

A target is a folder holding one table store; dev and prod are two targets
and never share a table. Staged tables are exposed as views that store
nothing; dimensions, facts and marts are written, each replaced whole.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.operators import facts, marts, quality
from shelfwise.operators.metrics import column_profile
from shelfwise.operators.staging import publish_views
from shelfwise.plans.checks import audit_target, recon_report, require_source_schemas
from shelfwise.plans.loads import FACT_TABLE, ItemFactJob, stage_fact_copy
from shelfwise.plans.models import LINEAGE, Models, with_models
from shelfwise.sources.storage import TableStore, job_folder

STAGED = [
    "stg_customers",
    "stg_orders",
    "stg_order_items",
    "stg_products",
    "stg_distribution_centers",
]
STORED = [name for name in LINEAGE if name not in STAGED]

COUNT_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())]
)


def _counts(named: list[tuple[str, DataFrame]], label: str = "table_name") -> DataFrame:
    """Row counts of several tables as one query (one job, one row each)."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias(label), "row_count") for name, df in named]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def publish_staging_views(spark: SparkSession, location: str) -> DataFrame:
    """Register the five staged views and count what a full read of each returns."""
    names = publish_views(spark, location)
    return _counts([(n, spark.table(n)) for n in names], "view_name")


def run_together(steps: dict[str, Callable[[], object]], threads: int) -> dict[str, object]:
    """Run independent steps as concurrent Spark jobs and return their results.

    Each step submits its own jobs from its own thread, so small models
    share the cluster instead of waiting in line; an error in any step is
    raised once all have finished.
    """
    with ThreadPoolExecutor(max_workers=max(1, threads)) as pool:
        futures = {name: pool.submit(step) for name, step in steps.items()}
        return {name: f.result() for name, f in futures.items()}


def build_tables(m: Models, target: str, threads: int = 4) -> TableStore:
    """Build every stored model into ``target``.

    The item fact is created in full when the target holds none, and loaded
    incrementally otherwise. Models are written in two waves of concurrent
    jobs: the item fact and the four dimensions, then the order fact and
    the marts, which read the stored item fact and customer dimension.
    """
    store = TableStore(m.spark, target)
    items_job = ItemFactJob(m.spark, m.location, target, m.sources)
    full = not store.exists(FACT_TABLE)

    def item_fact():
        if full:
            items_job.build_full()
        else:
            items_job.run(m.sources["order_items"], None)

    first = {FACT_TABLE: item_fact}
    for name in ["dim_customers", "dim_products", "dim_distribution_centers", "dim_dates"]:
        first[name] = lambda name=name: store.write(m.model(name), name)
    run_together(first, threads)
    fact, customers = store.read(FACT_TABLE), store.read("dim_customers")
    # A full build holds exactly the enriched rows, so the large item-to-order join runs once.
    orders = facts.fct_orders(m.stg_orders, fact) if full else m.fct_orders
    run_together(
        {
            "fct_orders": lambda: store.write(orders, "fct_orders"),
            "mart_revenue_by_segment": lambda: store.write(
                marts.mart_revenue_by_segment(fact, customers), "mart_revenue_by_segment"
            ),
            "mart_product_category_margin": lambda: store.write(
                marts.mart_product_category_margin(fact), "mart_product_category_margin"
            ),
        },
        threads,
    )
    return store


def build_warehouse(spark: SparkSession, location: str, target: str, threads: int = 4) -> DataFrame:
    """Stage, build and write every model of the warehouse into ``target``.

    Returns the row count of every object built.
    """
    require_source_schemas(spark, location)
    publish_views(spark, location)
    store = build_tables(Models(spark, location), target, threads)
    return _counts([(n, spark.table(n)) for n in STAGED] + [(n, store.read(n)) for n in STORED])


def warehouse_build(spark: SparkSession, location: str) -> DataFrame:
    """A full build into a fresh dev target."""
    return build_warehouse(spark, location, f"{job_folder(spark, 'warehouse_build')}/dev")


def target_profile(store: TableStore) -> DataFrame:
    """Every column of the tables stored in a target: type, NULLs and approximate distinct values."""
    return reduce(DataFrame.unionByName, (
        column_profile(store.read(name)).select(F.lit(name).alias("table_name"), "*") for name in STORED))


def warehouse_profile(spark: SparkSession, location: str) -> DataFrame:
    """Column profile of a full build, for the published documentation."""
    return target_profile(build_tables(Models(spark, location), f"{job_folder(spark, 'warehouse_profile')}/dev"))


REPORT_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("test", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("failures", T.LongType()),
    ]
)


@dataclass
class BuildOutcome:
    rows: list[tuple]
    built: list[str]

    @property
    def ok(self) -> bool:
        return all(r[3] == "pass" for r in self.rows)


def _ancestors(model: str) -> set[str]:
    seen: set[str] = set()
    todo = list(LINEAGE[model])
    while todo:
        parent = todo.pop()
        if parent not in seen:
            seen.add(parent)
            todo.extend(LINEAGE[parent])
    return seen


def _levels() -> list[list[str]]:
    """Models grouped by lineage depth: each level reads only earlier levels."""
    depth: dict[str, int] = {}
    for model, parents in LINEAGE.items():
        depth[model] = 1 + max((depth[p] for p in parents), default=-1)
    return [[m for m in LINEAGE if depth[m] == d] for d in range(max(depth.values()) + 1)]


def build_and_test_into(
    spark: SparkSession, location: str, target: str, threads: int = 4, full_refresh: bool = False
) -> BuildOutcome:
    """Build each model, run its declared tests, and skip what lies downstream of a failure.

    Staged models are views; the others are written to ``target`` before
    their tests read them back. An item fact that ``target`` already holds is
    continued incrementally, so loaded items keep the values they were loaded
    with, unless ``full_refresh`` is set. A model with a failing or skipped ancestor
    is neither built nor written, and its tests, like tests referring to a
    skipped model, are reported as skipped. Models of one lineage level are
    built as concurrent jobs, and the level's tests then run as one query
    whose counts alone reach the driver.
    """
    require_source_schemas(spark, location)
    m = Models(spark, location)
    publish_views(spark, location)
    store = TableStore(spark, target)
    tables: dict[str, DataFrame] = {}
    failing: set[str] = set()
    skipped: set[str] = set()
    results: dict[tuple[str, str, str], tuple[str, int | None]] = {}

    def build(model: str) -> None:
        if model == FACT_TABLE:
            items_job = ItemFactJob(spark, location, target)
            if store.exists(FACT_TABLE) and not full_refresh:
                items_job.run(m.sources["order_items"], None)
            else:
                items_job.build_full()
        elif model == "mart_revenue_by_segment":
            store.write(marts.mart_revenue_by_segment(tables[FACT_TABLE], tables["dim_customers"]), model)
        elif model == "mart_product_category_margin":
            store.write(marts.mart_product_category_margin(tables[FACT_TABLE]), model)
        else:
            store.write(m.model(model), model)

    for level in _levels():
        ready = []
        for model in level:
            if _ancestors(model) & (failing | skipped):
                skipped.add(model)
            else:
                ready.append(model)
        run_together({n: (lambda n=n: build(n)) for n in ready if n not in STAGED}, threads)
        for model in ready:
            tables[model] = spark.table(model) if model in STAGED else store.read(model)
        runnable = []
        for t in quality.DECLARED_TESTS:
            if t.model not in level:
                continue
            if t.model in skipped or (t.parent and t.parent in skipped):
                results[(t.model, t.column, t.test)] = ("skipped", None)
            else:
                runnable.append(t)
        if runnable:
            for row in quality.test_report(tables, runnable).collect():
                results[(row["model"], row["column_name"], row["test"])] = (row["status"], row["failures"])
                if row["status"] == "fail":
                    failing.add(row["model"])
    rows = [
        (t.model, t.column, t.test, *results[(t.model, t.column, t.test)])
        for t in quality.DECLARED_TESTS
    ]
    built = [n for n in LINEAGE if n not in skipped]
    return BuildOutcome(rows, built)


def build_and_test(spark: SparkSession, location: str) -> DataFrame:
    outcome = build_and_test_into(spark, location, f"{job_folder(spark, 'build_and_test')}/dev")
    return spark.createDataFrame(outcome.rows, REPORT_SCHEMA)


GATE_SCHEMA = T.StructType(
    [
        T.StructField("tests_failed", T.LongType()),
        T.StructField("tests_skipped", T.LongType()),
        T.StructField("checks_failed", T.LongType()),
        T.StructField("promote", T.BooleanType()),
    ]
)


@dataclass
class Release:
    """What a release found, and whether it was published."""

    tests_failed: int
    tests_skipped: int
    checks: dict[str, int]
    promoted: bool

    @property
    def checks_failed(self) -> int:
        return sum(1 for value in self.checks.values() if value)


def promote(spark: SparkSession, dev: str, prod: str, threads: int = 4) -> None:
    """Make prod a copy of the tables stored in dev, all at once.

    Every table is copied before one row publishes them together, so a stop at
    any point leaves all of prod as it was. Months of the item fact that dev has
    not rewritten since the last promotion are not copied again.
    """
    dev_store, prod_store = TableStore(spark, dev), TableStore(spark, prod)

    def copy(name: str) -> tuple[str, dict]:
        if name == FACT_TABLE:
            return stage_fact_copy(dev_store, prod_store)
        return prod_store.stage(dev_store.read(name), name), {"promoted_from": dev}

    prod_store.publish_together(run_together({name: (lambda name=name: copy(name)) for name in STORED}, threads))


def release(spark: SparkSession, location: str, dev: str, prod: str, full_refresh: bool = False) -> Release:
    """Build and test in dev, audit what it stores, and publish it to prod only when nothing failed.

    If failed tests kept the facts from ever being built, the reconciliation
    reports on the models over the source instead of stored tables.
    """
    outcome = build_and_test_into(spark, location, dev, full_refresh=full_refresh)
    status = [r[3] for r in outcome.rows]
    store = TableStore(spark, dev)
    stored = all(store.exists(name) for name in ("fct_order_items", "fct_orders"))
    report = audit_target(spark, location, dev) if stored else recon_report(spark, location)
    found = Release(status.count("fail"), status.count("skipped"), {r["check"]: r["value"] for r in report.collect()}, False)
    if found.tests_failed == 0 and found.checks_failed == 0:
        promote(spark, dev, prod)
        found.promoted = True
    return found


def gate_report(spark: SparkSession, found: Release) -> DataFrame:
    row = (found.tests_failed, found.tests_skipped, found.checks_failed, found.promoted)
    return spark.createDataFrame([row], GATE_SCHEMA)


def release_gate(spark: SparkSession, location: str) -> DataFrame:
    root = job_folder(spark, "release_gate")
    return gate_report(spark, release(spark, location, f"{root}/dev", f"{root}/prod"))


def stored_fact_roundtrip(spark: SparkSession, location: str) -> DataFrame:
    """Write the full-build item fact to a target and read it back with its schema."""
    fact = Models(spark, location).fct_order_items
    store = TableStore(spark, job_folder(spark, "stored_fact_roundtrip"))
    store.write(fact, FACT_TABLE)
    return store.read(FACT_TABLE, schema=fact.schema)


PART_SCHEMA_EXTRA = T.StructField("order_month", T.DateType())


def write_fact_by_month(spark: SparkSession, fact: DataFrame, store: TableStore) -> DataFrame:
    """Store the item fact partitioned by the month of its order date.

    A range repartition on (month, key) gives each task a contiguous slice,
    so a task writes files for one month or two instead of one per month,
    and a large month is still spread over several tasks. Filters on
    ``order_month`` then read only the matching folders.
    """
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    monthly = fact.withColumn("order_month", F.trunc("order_date", "month"))
    laid_out = monthly.repartitionByRange(parts, "order_month", "order_item_key")
    store.write(laid_out, "fct_order_items_by_month", partition_by=["order_month"])
    schema = T.StructType([*fact.schema.fields, PART_SCHEMA_EXTRA])
    return store.read("fct_order_items_by_month", schema=schema)


def partitioned_fact_write(spark: SparkSession, location: str) -> DataFrame:
    """Rows and revenue of each stored month part of the item fact."""
    store = TableStore(spark, job_folder(spark, "partitioned_fact_write"))
    stored = write_fact_by_month(spark, Models(spark, location).fct_order_items, store)
    return stored.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("sale_price").alias("total_revenue"),
    )


# Reference SQL (DuckDB dialect, raw tables as views).
PUBLISH_STAGING_VIEWS_SQL = with_models(
    "\nUNION ALL\n".join(f"SELECT '{n}' AS view_name, count(*) AS row_count FROM {n}" for n in STAGED)
)
STORED_FACT_ROUNDTRIP_SQL = with_models("SELECT * FROM fct_order_items")
PARTITIONED_FACT_WRITE_SQL = with_models(
    """SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, count(*) AS row_count,
           CAST(sum(sale_price) AS DECIMAL(22,2)) AS total_revenue
    FROM fct_order_items GROUP BY 1"""
)
WAREHOUSE_BUILD_SQL = with_models(
    "\nUNION ALL\n".join(
        f"SELECT '{n}' AS table_name, count(*) AS row_count FROM {n}" for n in [*STAGED, *STORED]
    )
)
