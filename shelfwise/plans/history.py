"""The product snapshot job: type-2 history of the catalogue, one run per extract.

The history lives in a table store as an append-only log of versions; each
run publishes one new part holding the versions it opened, together with its
counts of new, changed, unchanged and missing products.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.calendar import ntz_literal
from shelfwise.functions.rows import one_row_per_key
from shelfwise.operators import history
from shelfwise.operators.incremental import read_times
from shelfwise.operators.staging import stg_order_items
from shelfwise.sources.storage import TableStore, job_folder
from shelfwise.sources.tables import read_source

HISTORY_TABLE = "snap_products"
KEY = "product_key"
TRACKED = ["product_name", "category", "department", "cost", "retail_price"]
CHECKED = ["retail_price", "category", "department"]
HISTORY_COLUMNS = [KEY, *TRACKED, "scd_id", "updated_at", "valid_from", "valid_to"]

LOG_SCHEMA = T.StructType(
    [
        T.StructField(KEY, T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("department", T.StringType()),
        T.StructField("cost", T.DecimalType(12, 2)),
        T.StructField("retail_price", T.DecimalType(12, 2)),
        T.StructField("scd_id", T.StringType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("valid_from", T.TimestampNTZType()),
    ]
)

RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("extracted_at", T.TimestampNTZType()),
        T.StructField("new_keys", T.LongType()),
        T.StructField("changed_keys", T.LongType()),
        T.StructField("unchanged_keys", T.LongType()),
        T.StructField("missing_keys", T.LongType()),
    ]
)


def extract_at(extracts: DataFrame, when: _dt.datetime) -> DataFrame:
    """One catalogue extract in snapshot form, exact repeats once.

    An id with two different rows in the extract stops the run with an
    error; the filter on ``extracted_at`` reaches the Parquet scan.
    """
    rows = extracts.where(F.col("extracted_at") == ntz_literal(when)).drop("extracted_at")
    unique = one_row_per_key(rows, ["id"], "catalogue extract")
    return unique.select(F.col("id").alias(KEY), F.col("name").alias("product_name"), *TRACKED[1:])


def extract_key_check(extracts: DataFrame) -> DataFrame:
    """Ids listed more than once in one extract, with how many different rows they carry.

    Rows are first counted per whole row (NULL equal to NULL), then per
    (extract, id); both aggregates combine partially on the map side.
    """
    per_row = extracts.where(F.col("id").isNotNull()).groupBy(*extracts.columns).agg(
        F.count(F.lit(1)).alias("_n")
    )
    return (
        per_row.groupBy("extracted_at", "id")
        .agg(F.sum("_n").alias("n_records"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("n_records") > 1)
        .select("extracted_at", F.col("id").alias(KEY), "n_records", "distinct_rows")
    )


class ProductHistory:
    """The snapshot job over one history store (one per output location)."""

    def __init__(self, spark: SparkSession, state: str):
        self.spark = spark
        self.store = TableStore(spark, state)

    def log(self) -> DataFrame | None:
        """All published parts of the version log, read with their known schema."""
        parts = [h["path"] for h in self.store.history(HISTORY_TABLE)]
        if not parts:
            return None
        return self.spark.read.schema(LOG_SCHEMA).parquet(*parts)

    def history(self) -> DataFrame:
        log = self.log()
        if log is None:
            raise FileNotFoundError("the product history has no runs yet")
        return history.with_valid_to(log, KEY).select(*HISTORY_COLUMNS)

    def run(self, current: DataFrame, as_of: _dt.datetime) -> dict:
        """Compare the open versions with ``current`` and append the versions opened at ``as_of``."""
        runs = self.store.history(HISTORY_TABLE)
        last = max((_dt.datetime.fromisoformat(r["note"]["as_of"]) for r in runs), default=None)
        if last is not None and as_of < last:
            raise ValueError(f"snapshot time {as_of} is earlier than the history ({last})")
        if last == as_of:
            return runs[-1]["note"]
        log = self.log()
        opened = None if log is None else history.open_versions(log, KEY, TRACKED)
        if opened is None:
            counts = current.agg(F.count(F.lit(1)).alias("new")).collect()[0].asDict()
        else:
            states = history.compare_with_current(opened, current, KEY, CHECKED)
            counts = states.groupBy().pivot("state", ["new", "changed", "unchanged", "missing"]).agg(
                F.count(F.lit(1))
            ).collect()[0].asDict()
        fresh = history.new_versions(opened, current, KEY, TRACKED, CHECKED, as_of)
        note = {
            "as_of": as_of.isoformat(),
            "new_keys": counts.get("new") or 0,
            "changed_keys": counts.get("changed") or 0,
            "unchanged_keys": counts.get("unchanged") or 0,
            "missing_keys": counts.get("missing") or 0,
        }
        self.store.write(fresh, HISTORY_TABLE, note=note)
        return note

    def run_log(self) -> DataFrame:
        rows = [
            (
                _dt.datetime.fromisoformat(h["note"]["as_of"]),
                h["note"]["new_keys"],
                h["note"]["changed_keys"],
                h["note"]["unchanged_keys"],
                h["note"]["missing_keys"],
            )
            for h in self.store.history(HISTORY_TABLE)
        ]
        return self.spark.createDataFrame(rows, RUN_LOG_SCHEMA)


def _extracts(spark: SparkSession, location: str) -> DataFrame:
    return read_source(spark, location, "product_extracts")


def extract_times(extracts: DataFrame) -> list[_dt.datetime]:
    """The snapshot schedule: the distinct extraction times of the catalogue archive."""
    return read_times(extracts)




def replay_history(spark: SparkSession, location: str, name: str, runs: int | None = None) -> ProductHistory:
    """A fresh history with one run per catalogue extract in time order."""
    job = ProductHistory(spark, job_folder(spark, name))
    extracts = _extracts(spark, location)
    times = extract_times(extracts)
    for when in times if runs is None else times[:runs]:
        job.run(extract_at(extracts, when), when)
    return job


def scd2_initial(spark: SparkSession, location: str) -> DataFrame:
    """The history after its first run: one open version per product of the first extract."""
    return replay_history(spark, location, "scd2_initial", runs=1).history()


def snap_products(spark: SparkSession, location: str) -> DataFrame:
    """The history after the second run."""
    return replay_history(spark, location, "snap_products", runs=2).history()


def product_snapshot_replay(spark: SparkSession, location: str) -> DataFrame:
    return replay_history(spark, location, "product_snapshot_replay").history()


def snapshot_run_log(spark: SparkSession, location: str) -> DataFrame:
    return replay_history(spark, location, "snapshot_run_log").run_log()


def snapshot_current(spark: SparkSession, location: str) -> DataFrame:
    """Open versions, flagged by presence in the latest extract."""
    hist = replay_history(spark, location, "snapshot_current").history()
    extracts = _extracts(spark, location)
    latest_ids = (
        extracts.where(F.col("extracted_at") == extracts.select(F.max("extracted_at")).scalar())
        .select(F.col("id").alias(KEY))
        .distinct()
        .withColumn("in_latest_extract", F.lit(True))
    )
    return (
        hist.where(F.col("valid_to").isNull())
        .join(latest_ids, KEY, "left")
        .select(
            KEY,
            *TRACKED,
            "valid_from",
            F.coalesce(F.col("in_latest_extract"), F.lit(False)).alias("in_latest_extract"),
        )
    )


SNAPSHOT_AS_OF = _dt.datetime(2026, 3, 15)


def snapshot_as_of(spark: SparkSession, location: str, when: _dt.datetime = SNAPSHOT_AS_OF) -> DataFrame:
    hist = replay_history(spark, location, "snapshot_as_of").history()
    return history.valid_at(hist, when).select(KEY, *TRACKED, "valid_from", "valid_to")


def product_version_counts(spark: SparkSession, location: str) -> DataFrame:
    hist = replay_history(spark, location, "product_version_counts").history()
    return hist.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("valid_from").alias("first_valid_from"),
        F.max("valid_from").alias("last_valid_from"),
    )


def snapshot_price_changes(spark: SparkSession, location: str) -> DataFrame:
    """Every list-price change in the product history: old and new price at the version start.

    A window over each product's versions (a handful per product) pairs
    each version with the one it closed.
    """
    hist = replay_history(spark, location, "snapshot_price_changes").history()
    w = Window.partitionBy(KEY).orderBy("valid_from")
    paired = hist.select(
        KEY,
        "valid_from",
        F.lag("retail_price").over(w).alias("old_retail_price"),
        F.col("retail_price").alias("new_retail_price"),
        F.lag("valid_from").over(w).alias("_previous"),
    )
    return paired.where(
        F.col("_previous").isNotNull() & ~F.col("old_retail_price").eqNullSafe(F.col("new_retail_price"))
    ).select(
        KEY,
        F.col("valid_from").alias("changed_at"),
        "old_retail_price",
        "new_retail_price",
        (F.col("new_retail_price") - F.col("old_retail_price")).alias("price_change"),
    )


def extract_key_check_job(spark: SparkSession, location: str) -> DataFrame:
    return extract_key_check(_extracts(spark, location))


def item_list_price_as_of(spark: SparkSession, location: str) -> DataFrame:
    """Recent items priced against the list price valid when each was created.

    A left join on the product key with the validity interval as an extra
    condition; a product has only a handful of versions, so each item meets
    few candidates. The closed versions are stored first: adaptive skew
    handling splits hot products only if both sides of the join are plain reads.
    """
    extracts = _extracts(spark, location)
    hist = replay_history(spark, location, "item_list_price_as_of").history()
    items = stg_order_items(read_source(spark, location, "order_items")).where(
        F.col("product_key").isNotNull()
        & (F.col("item_created_at") >= extracts.select(F.min("extracted_at")).scalar())
    )
    versions = hist.select(
        F.col(KEY).alias("_pk"),
        F.col("retail_price").alias("list_price_then"),
        F.col("valid_from").alias("_from"),
        F.col("valid_to").alias("_to"),
    )
    path = job_folder(spark, "list-price-versions")
    versions.write.parquet(path)
    versions = spark.read.schema(versions.schema).parquet(path)
    cond = (
        (items[KEY] == versions["_pk"])
        & (versions["_from"] <= items["item_created_at"])
        & (versions["_to"].isNull() | (items["item_created_at"] < versions["_to"]))
    )
    return items.join(versions, cond, "left").select(
        "order_item_key",
        KEY,
        "item_created_at",
        "sale_price",
        "list_price_then",
        (F.col("list_price_then") - F.col("sale_price")).alias("discount"),
    )


# Reference SQL (DuckDB dialect). Replaying the snapshot run by run is
# equivalent to one pass over each product's appearances in time order: a
# version opens at the first appearance and wherever a checked column differs
# from the previous appearance (the open version's values, since any checked
# difference would have opened a new one), and it closes where the next opens.
def _history_sql(runs: int | None = None) -> str:
    limit = "" if runs is None else f"WHERE extracted_at IN (SELECT extracted_at FROM runs ORDER BY 1 LIMIT {runs})"
    return f"""WITH runs AS (SELECT DISTINCT extracted_at FROM product_extracts),
ex AS (SELECT DISTINCT extracted_at, id, name, category, department, cost, retail_price
       FROM product_extracts {limit}),
seq AS (SELECT *, row_number() OVER w AS rn,
               lag(retail_price) OVER w IS DISTINCT FROM retail_price
               OR lag(category) OVER w IS DISTINCT FROM category
               OR lag(department) OVER w IS DISTINCT FROM department AS differs
        FROM ex WINDOW w AS (PARTITION BY id ORDER BY extracted_at)),
versions AS (SELECT id AS product_key, name AS product_name, category, department, cost,
                    retail_price, extracted_at AS valid_from
             FROM seq WHERE rn = 1 OR differs),
history AS (SELECT product_key, product_name, category, department, cost, retail_price,
                   md5(CAST(product_key AS VARCHAR) || '|' || strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f'))
                       AS scd_id,
                   valid_from AS updated_at, valid_from,
                   lead(valid_from) OVER (PARTITION BY product_key ORDER BY valid_from) AS valid_to
            FROM versions)"""


SCD2_INITIAL_SQL = _history_sql(1) + "\nSELECT * FROM history"
SNAP_PRODUCTS_SQL = _history_sql(2) + "\nSELECT * FROM history"
PRODUCT_SNAPSHOT_REPLAY_SQL = _history_sql() + "\nSELECT * FROM history"
SNAPSHOT_RUN_LOG_SQL = _history_sql() + """
SELECT r.extracted_at,
       count(*) FILTER (WHERE s.rn = 1) AS new_keys,
       count(*) FILTER (WHERE s.rn > 1 AND s.differs) AS changed_keys,
       count(*) FILTER (WHERE s.rn > 1 AND NOT s.differs) AS unchanged_keys,
       (SELECT count(*) FROM (SELECT id, min(extracted_at) AS f FROM ex GROUP BY id)
        WHERE f < r.extracted_at) - count(*) FILTER (WHERE s.rn > 1) AS missing_keys
FROM runs r JOIN seq s ON s.extracted_at = r.extracted_at
GROUP BY r.extracted_at"""
SNAPSHOT_CURRENT_SQL = _history_sql() + """
SELECT product_key, product_name, category, department, cost, retail_price, valid_from,
       product_key IN (SELECT id FROM product_extracts
                       WHERE extracted_at = (SELECT max(extracted_at) FROM product_extracts))
           AS in_latest_extract
FROM history WHERE valid_to IS NULL"""
SNAPSHOT_AS_OF_SQL = _history_sql() + """
SELECT product_key, product_name, category, department, cost, retail_price, valid_from, valid_to
FROM history
WHERE valid_from <= TIMESTAMP '2026-03-15 00:00:00'
  AND (valid_to IS NULL OR valid_to > TIMESTAMP '2026-03-15 00:00:00')"""
PRODUCT_VERSION_COUNTS_SQL = _history_sql() + """
SELECT product_key, count(*) AS versions, min(valid_from) AS first_valid_from,
       max(valid_from) AS last_valid_from
FROM history GROUP BY product_key"""
EXTRACT_KEY_CHECK_SQL = """
SELECT extracted_at, id AS product_key, sum(n) AS n_records, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS n FROM product_extracts GROUP BY ALL)
WHERE id IS NOT NULL GROUP BY extracted_at, id HAVING sum(n) > 1"""
ITEM_LIST_PRICE_AS_OF_SQL = _history_sql() + """
SELECT i.id AS order_item_key, i.product_id AS product_key, i.created_at AS item_created_at,
       i.sale_price, h.retail_price AS list_price_then, h.retail_price - i.sale_price AS discount
FROM order_items i
LEFT JOIN history h ON h.product_key = i.product_id AND h.valid_from <= i.created_at
                   AND (h.valid_to IS NULL OR i.created_at < h.valid_to)
WHERE i.product_id IS NOT NULL
  AND i.created_at >= (SELECT min(extracted_at) FROM product_extracts)"""
SNAPSHOT_PRICE_CHANGES_SQL = _history_sql() + """
SELECT product_key, valid_from AS changed_at, old_retail_price, retail_price AS new_retail_price,
       retail_price - old_retail_price AS price_change
FROM (SELECT *, lag(retail_price) OVER w AS old_retail_price, lag(valid_from) OVER w AS previous
      FROM history WINDOW w AS (PARTITION BY product_key ORDER BY valid_from))
WHERE previous IS NOT NULL AND old_retail_price IS DISTINCT FROM retail_price"""
