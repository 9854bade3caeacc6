"""Named data-quality and reconciliation queries."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.calendar import hours_between, ntz_literal
from shelfwise.operators import facts, quality, reconcile
from shelfwise.operators.staging import STAGED_ITEM_COLUMNS, stg_order_items
from shelfwise.plans.loads import ItemFactJob, item_source_current
from shelfwise.plans.models import Models, with_models
from shelfwise.sources.storage import TableStore, job_folder
from shelfwise.sources.tables import BUILD_SOURCES, SOURCE_COLUMNS, read_raw, read_source

ITEM_TESTED_COLUMNS = ["order_item_key", "order_key", "product_key", "customer_key"]


def dq_not_null(spark: SparkSession, location: str) -> DataFrame:
    """Staged item rows with a NULL in a column the item tests declare not null."""
    return quality.null_rows(Models(spark, location).stg_order_items, ITEM_TESTED_COLUMNS)


def dq_unique(spark: SparkSession, location: str) -> DataFrame:
    """Order keys held by more than one staged order row."""
    return quality.repeated_values(Models(spark, location).stg_orders, ["order_key"])


def dq_accepted_values(spark: SparkSession, location: str) -> DataFrame:
    """Stored order statuses outside the five allowed values, with row counts."""
    return quality.unaccepted_values(
        Models(spark, location).stg_orders, "order_status", quality.ORDER_STATUSES
    )


def dq_relationships(spark: SparkSession, location: str) -> DataFrame:
    """Staged items whose non-null order key names no staged order."""
    m = Models(spark, location)
    return quality.orphan_rows(m.stg_order_items, "order_key", m.stg_orders, "order_key")


def model_tables(m: Models) -> dict[str, DataFrame]:
    names = {t.model for t in quality.DECLARED_TESTS} | {
        t.parent for t in quality.DECLARED_TESTS if t.parent
    }
    return {n: m.model(n) for n in names}


def built_models(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    """Every tested model, with the item fact written once and the rest built from it.

    The item fact carries the build's one large join (items to orders); it
    is stored in the shared state folder, and the order fact and both marts
    are rolled up from that stored copy, so no test recomputes the join.
    """
    m = Models(spark, location)
    store = TableStore(spark, job_folder(spark, "dq_test_report"))
    fact = store.read_path(store.stage(m.fct_order_items, "fct_order_items"))
    tables = model_tables(Models(spark, location, fact=fact, sources=m.sources))
    tables["fct_orders"] = facts.fct_orders(m.stg_orders, fact)
    return tables


def dq_test_report(spark: SparkSession, location: str) -> DataFrame:
    """All 39 declared tests over a complete build."""
    return quality.test_report(built_models(spark, location))


def quarantine_bad_items(spark: SparkSession, location: str) -> DataFrame:
    """Quarantined staged items with their reasons; clean items are stored apart.

    The tagged items are written once, and both the quarantine table and
    the clean staged items are split from that stored copy.
    """
    m = Models(spark, location)
    store = TableStore(spark, job_folder(spark, "quarantine_bad_items"))
    tagged = store.read_path(store.write(quality.quarantine(m.stg_order_items, m.stg_orders), "tagged"))
    bad = tagged.where(F.size("reasons") > 0)
    store.write(bad, "quarantined_order_items")
    store.write(tagged.where(F.size("reasons") == 0).select(*STAGED_ITEM_COLUMNS), "clean_order_items")
    return store.read("quarantined_order_items")


FRESHNESS_AS_OF = _dt.datetime(2026, 7, 5)
FRESHNESS_SOURCES = ("shop_users", "shop_orders", "order_items", "order_item_changes")


def source_freshness(
    spark: SparkSession, location: str, as_of: _dt.datetime = FRESHNESS_AS_OF
) -> DataFrame:
    """Newest creation time of each timed source and its age in hours at ``as_of``."""
    parts = []
    for name in FRESHNESS_SOURCES:
        parts.append(
            read_source(spark, location, name).agg(
                F.lit(name).alias("table_name"),
                F.max("created_at").alias("max_created_at"),
                F.count(F.lit(1)).alias("row_count"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    age = hours_between(F.col("max_created_at"), ntz_literal(as_of))
    return out.select("table_name", "max_created_at", age.alias("age_hours"), "row_count")


def recon_item_row_delta(spark: SparkSession, location: str) -> DataFrame:
    m = Models(spark, location)
    return reconcile.row_count_delta(m.fct_order_items, m.stg_order_items)


def recon_order_row_delta(spark: SparkSession, location: str) -> DataFrame:
    m = Models(spark, location)
    return reconcile.row_count_delta(m.fct_orders, m.stg_orders)


def recon_orphan_items(spark: SparkSession, location: str) -> DataFrame:
    m = Models(spark, location)
    return reconcile.orphan_count(m.fct_order_items, m.fct_orders, "order_key")


def recon_null_prices(spark: SparkSession, location: str) -> DataFrame:
    return reconcile.null_count(Models(spark, location).fct_order_items, "sale_price")


def recon_report(spark: SparkSession, location: str) -> DataFrame:
    """The four reconciliation checks after a full build."""
    m = Models(spark, location)
    return reconcile.reconciliation_report(m.fct_order_items, m.stg_order_items, m.fct_orders, m.stg_orders)


def audit_target(
    spark: SparkSession, location: str, target: str, staged_items: DataFrame | None = None
) -> DataFrame:
    """The four checks on the fact tables that ``target`` holds, compared with today's source.

    The facts are read as stored, never computed again, so damaged or stale
    tables show. ``staged_items`` replaces the staged order items of ``location``.
    """
    m, store = Models(spark, location), TableStore(spark, target)
    return reconcile.reconciliation_report(
        store.read("fct_order_items"),
        m.stg_order_items if staged_items is None else staged_items,
        store.read("fct_orders"),
        m.stg_orders,
    )


def qa_audit(spark: SparkSession, location: str) -> DataFrame:
    """The four checks against the state the scheduled incremental runs leave.

    Staged items are the current item source; the order fact is rebuilt over
    it; the item fact is the one the incremental job stored.
    """
    job = ItemFactJob(spark, location, job_folder(spark, "qa_audit"))
    fact = job.replay()
    current = job.models(item_source_current(spark, location))
    return reconcile.reconciliation_report(
        fact, stg_order_items(current.sources["order_items"]), current.fct_orders, current.stg_orders
    )


SCHEMA_CHECK_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("expected_type", T.StringType()),
        T.StructField("found_type", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)


def schema_findings(
    spark: SparkSession, location: str, tables: tuple[str, ...] = BUILD_SOURCES
) -> list[tuple]:
    """Expected against stored column types of sources, by default the five of a build.

    Only file footers are read (the schema of each dataset), never rows.
    """
    rows = []
    for table in tables:
        found = {f.name: f.dataType.simpleString() for f in read_raw(spark, location, table).schema}
        expected = dict(SOURCE_COLUMNS[table])
        for column, want in SOURCE_COLUMNS[table]:
            got = found.get(column)
            status = "missing" if got is None else ("ok" if got == want else "mismatch")
            rows.append((table, column, want, got, status))
        for column, got in found.items():
            if column not in expected:
                rows.append((table, column, None, got, "extra"))
    return rows


def require_source_schemas(
    spark: SparkSession, location: str, tables: tuple[str, ...] = BUILD_SOURCES
) -> None:
    """Stop before staging when a source lacks a column or holds another type."""
    bad = [r for r in schema_findings(spark, location, tables) if r[4] in ("missing", "mismatch")]
    if bad:
        raise ValueError(f"source schema check failed: {bad}")


def source_schema_check(spark: SparkSession, location: str) -> DataFrame:
    return spark.createDataFrame(schema_findings(spark, location), SCHEMA_CHECK_SCHEMA)


# Reference SQL (DuckDB dialect, raw tables as views).
_STAGED_ITEM_LIST = ", ".join(STAGED_ITEM_COLUMNS)
DQ_NOT_NULL_SQL = with_models(
    "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, {_STAGED_ITEM_LIST} FROM stg_order_items WHERE {c} IS NULL"
        for c in ITEM_TESTED_COLUMNS
    )
)
DQ_UNIQUE_SQL = with_models(
    """SELECT order_key, count(*) AS n_records FROM stg_orders
    WHERE order_key IS NOT NULL GROUP BY order_key HAVING count(*) > 1"""
)
_STATUS_LIST = ", ".join(f"'{v}'" for v in quality.ORDER_STATUSES)
DQ_ACCEPTED_VALUES_SQL = with_models(
    f"""SELECT order_status AS value, count(*) AS n_records FROM stg_orders
    WHERE order_status IS NOT NULL AND order_status NOT IN ({_STATUS_LIST}) GROUP BY order_status"""
)
DQ_RELATIONSHIPS_SQL = with_models(
    """SELECT i.* FROM stg_order_items i
    WHERE i.order_key IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM stg_orders o WHERE o.order_key = i.order_key)"""
)


def _test_sql(t: quality.DataTest) -> str:
    if t.test == "not_null":
        count = f"SELECT count(*) FROM {t.model} WHERE {t.column} IS NULL"
    elif t.test == "unique":
        count = (
            f"SELECT count(*) FROM (SELECT {t.column} FROM {t.model} WHERE {t.column} IS NOT NULL "
            f"GROUP BY {t.column} HAVING count(*) > 1)"
        )
    elif t.test == "accepted_values":
        allowed = ", ".join(f"'{v}'" for v in t.values)
        count = (
            f"SELECT count(DISTINCT {t.column}) FROM {t.model} "
            f"WHERE {t.column} IS NOT NULL AND {t.column} NOT IN ({allowed})"
        )
    else:
        count = (
            f"SELECT count(*) FROM {t.model} c WHERE c.{t.column} IS NOT NULL AND NOT EXISTS "
            f"(SELECT 1 FROM {t.parent} p WHERE p.{t.parent_column} = c.{t.column})"
        )
    return (
        f"SELECT '{t.model}' AS model, '{t.column}' AS column_name, '{t.test}' AS test, "
        f"({count}) AS failures"
    )


DQ_TEST_REPORT_SQL = with_models(
    "SELECT model, column_name, test, failures, "
    "CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM (\n"
    + "\nUNION ALL\n".join(_test_sql(t) for t in quality.DECLARED_TESTS)
    + ")"
)
QUARANTINE_BAD_ITEMS_SQL = with_models(
    f"""SELECT {_STAGED_ITEM_LIST}, reasons FROM (
        SELECT i.*, list_filter([
            CASE WHEN i.order_item_key IS NULL THEN 'null_order_item_key' END,
            CASE WHEN i.order_key IS NULL THEN 'null_order_key' END,
            CASE WHEN i.product_key IS NULL THEN 'null_product_key' END,
            CASE WHEN i.customer_key IS NULL THEN 'null_customer_key' END,
            CASE WHEN i.order_item_key IN (SELECT order_item_key FROM stg_order_items
                                           WHERE order_item_key IS NOT NULL
                                           GROUP BY 1 HAVING count(*) > 1)
                 THEN 'duplicate_order_item_key' END,
            CASE WHEN i.order_key IS NOT NULL AND NOT EXISTS
                     (SELECT 1 FROM stg_orders o WHERE o.order_key = i.order_key)
                 THEN 'unknown_order' END], lambda x: x IS NOT NULL) AS reasons
        FROM stg_order_items i)
    WHERE len(reasons) > 0"""
)
SOURCE_FRESHNESS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS table_name, max(created_at) AS max_created_at,
       (epoch_us(TIMESTAMP '2026-07-05 00:00:00') - epoch_us(max(created_at))) / 3.6e9 AS age_hours,
       count(*) AS row_count FROM {name}"""
    for name in FRESHNESS_SOURCES
)
RECON_ITEM_ROW_DELTA_SQL = with_models(
    "SELECT (SELECT count(*) FROM fct_order_items) - (SELECT count(*) FROM stg_order_items) AS value"
)
RECON_ORDER_ROW_DELTA_SQL = with_models(
    "SELECT (SELECT count(*) FROM fct_orders) - (SELECT count(*) FROM stg_orders) AS value"
)
RECON_ORPHAN_ITEMS_SQL = with_models(
    """SELECT count(*) AS value FROM fct_order_items f
    WHERE NOT EXISTS (SELECT 1 FROM fct_orders o WHERE o.order_key = f.order_key)"""
)
RECON_NULL_PRICES_SQL = with_models(
    "SELECT count(*) AS value FROM fct_order_items WHERE sale_price IS NULL"
)
RECON_REPORT_SQL = with_models(
    """SELECT "check", value, CASE WHEN value = 0 THEN 'OK' ELSE 'FAIL' END AS status FROM (
        SELECT 'item_row_delta' AS "check",
               (SELECT count(*) FROM fct_order_items) - (SELECT count(*) FROM stg_order_items) AS value
        UNION ALL SELECT 'order_row_delta',
               (SELECT count(*) FROM fct_orders) - (SELECT count(*) FROM stg_orders)
        UNION ALL SELECT 'orphan_items', (SELECT count(*) FROM fct_order_items f
               WHERE NOT EXISTS (SELECT 1 FROM fct_orders o WHERE o.order_key = f.order_key))
        UNION ALL SELECT 'null_sale_price',
               (SELECT count(*) FROM fct_order_items WHERE sale_price IS NULL))"""
)
