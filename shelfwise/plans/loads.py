"""The incremental item-fact job and the queries around it.

The job keeps the item fact as a stored table. A run reads the fact as the
previous run left it, takes the source items created strictly after its
newest item (the high-water mark), enriches them and upserts them by
``order_item_key``. The fact is stored in one part per order month, and a run
rewrites only the months that its batch touches. A new version is published
only when its parts are complete, so a stopped run leaves the previous state
intact and a restart resumes from the last published state.
"""

from __future__ import annotations

import datetime as _dt
import json
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.calendar import ntz_literal
from shelfwise.operators import enrichment, facts, incremental, marts
from shelfwise.operators.staging import stg_order_items
from shelfwise.plans.models import (
    Models,
    enriched_sql,
    fact_sql,
    staged_items_sql,
    upsert_sql,
    with_models,
)
from shelfwise.sources.storage import TableStore, job_folder
from shelfwise.sources.tables import load_sources, read_source

FACT_TABLE = "fct_order_items"
KEY = "order_item_key"

# Up to this many replaced item keys (about 50 MB) are sent to every task that rewrites
# stored months; more are matched by a shuffle.
SENT_KEYS = 1_000_000

# A month is laid out anew after it was rewritten in place this often, as each time may add a small file.
MAX_PATCHES = 16

RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("extracted_at", T.TimestampNTZType()),
        T.StructField("mark_before", T.TimestampNTZType()),
        T.StructField("batch_rows", T.LongType()),
        T.StructField("keys_replaced", T.LongType()),
        T.StructField("keys_inserted", T.LongType()),
        T.StructField("mark_after", T.TimestampNTZType()),
    ]
)


def _ts(value) -> _dt.datetime | None:
    if value is None or isinstance(value, _dt.datetime):
        return value
    return _dt.datetime.fromisoformat(value)


def _order_month() -> Column:
    return F.coalesce(F.date_format("order_date", "yyyy-MM"), F.lit("undated")).alias("order_month")


def _totals(parts: dict[str, dict]) -> dict:
    """What a version's note says of the whole fact; its mark is the newest creation time."""
    newest = [_ts(part["newest"]) for part in parts.values() if part["newest"] is not None]
    return {
        "row_count": sum(part["rows"] for part in parts.values()),
        "mark_after": max(newest, default=incremental.MARK_FLOOR),
        "parts": parts,
    }


def extract_times(changes: DataFrame) -> list[_dt.datetime]:
    """The job's schedule: the distinct extraction times of the change feed."""
    return incremental.read_times(changes)


def _stage_by_month(store: TableStore, fact: DataFrame | None, in_place: DataFrame | None = None) -> str:
    """Write fact rows into one folder per order month.

    Rows are rebalanced by month first, so that a task writes few files and a
    large month is spread over several tasks. Rows ``in_place`` come from stored
    months, so the tasks that read them hold few months and write them as they are.
    """
    monthly = []
    if fact is not None:
        monthly.append(fact.select("*", _order_month()).hint("rebalance", F.col("order_month")))
    if in_place is not None:
        monthly.append(in_place.select("*", _order_month()))
    return store.stage(reduce(DataFrame.unionByName, monthly), FACT_TABLE, ["order_month"])


def stage_fact_copy(source: TableStore, target: TableStore) -> tuple[str, dict]:
    """Copy the stored fact to another target; returns the new version's folder and note.

    Months whose files were already copied for the target's current version
    stay as they are.
    """
    version, held = source.latest(FACT_TABLE), target.latest(FACT_TABLE)
    parts, done = version["note"]["parts"], held["note"]["parts"] if held else {}
    same = {m: done[m] for m, part in parts.items() if m in done and done[m]["copied_from"] == part["path"]}
    changed = {m: part for m, part in parts.items() if m not in same}
    if changed or not same:
        rows = source.read_version(version | {"note": {"parts": changed}})
        path = _stage_by_month(target, None, in_place=rows)
        changed = {
            m: part | {"path": f"{path}/order_month={m}", "copied_from": part["path"]} for m, part in changed.items()}
    else:
        path = held["path"]
    return path, {"kind": "copy", **_totals(same | changed)}


class ItemFactJob:
    """The scheduled incremental load of the item fact, stored under ``state``."""

    def __init__(
        self, spark: SparkSession, location: str, state: str, sources: dict[str, DataFrame] | None = None
    ):
        self.spark = spark
        self.location = location
        self.store = TableStore(spark, state)
        self.sources = load_sources(spark, location) if sources is None else sources

    @cached_property
    def changes(self) -> DataFrame:
        """The later extracts of the item source; a location without them can still be built."""
        return read_source(self.spark, self.location, "order_item_changes")

    def models(self, items: DataFrame | None = None) -> Models:
        return Models(self.spark, self.location, items=items, sources=self.sources)

    def current_items(self, up_to: _dt.datetime | None = None) -> DataFrame:
        """The order-item source as read at ``up_to`` (all extracts when None)."""
        return incremental.overlay_changes(self.sources["order_items"], self.changes, up_to=up_to)

    def fact(self) -> DataFrame:
        return self.store.read(FACT_TABLE)

    def _stage_months(self, fact: DataFrame, in_place: DataFrame | None = None) -> tuple[str, dict[str, dict]]:
        """Write fact rows as one part per order month; returns the folder and the parts.

        Each part notes its row count, its range of item keys and its newest
        creation time.
        """
        path = _stage_by_month(self.store, fact, in_place)
        found = (
            self.store.read_path(path, fact.select("*", _order_month()).schema)
            .groupBy("order_month")
            .agg(
                F.count(F.lit(1)).alias("rows"),
                F.min(KEY).alias("first_key"),
                F.max(KEY).alias("last_key"),
                F.max("item_created_at").alias("newest"),
            )
            .collect()
        )
        parts = {}
        for row in found:
            part = row.asDict()
            month = part.pop("order_month")
            parts[month] = {"path": f"{path}/order_month={month}", **part}
        if not parts:
            path = self.store.stage(fact.limit(0), FACT_TABLE)
        return path, parts

    def _full_fact(self, items: DataFrame | None) -> DataFrame:
        """The fact rows of a whole source, whose items aren't shuffled to meet their orders."""
        m = self.models(items)
        odd = enrichment.odd_order_keys(m.stg_order_items, m.stg_orders)
        odd = self.store.read_path(self.store.stage(odd, "batches"), odd.schema)
        matched = enrichment.items_by_order(m.stg_order_items, odd)
        return facts.fct_order_items(enrichment.with_prices(matched, m.stg_products))

    def build_full(self, items: DataFrame | None = None, extracted_at=None, **about) -> dict:
        """Create or fully refresh the stored fact from a source state; ``about`` goes into its note."""
        path, parts = self._stage_months(self._full_fact(items))
        note = {"kind": "full", "extracted_at": extracted_at, **about, **_totals(parts)}
        self.store.publish(FACT_TABLE, path, note)
        return note

    def create_empty(self) -> None:
        """Create the stored fact with no rows (its mark is then the floor)."""
        empty = self.models().fct_order_items.limit(0)
        note = {"kind": "empty", "row_count": 0, "mark_after": incremental.MARK_FLOOR, "parts": {}}
        self.store.write(empty, FACT_TABLE, note=note)

    def stage_run(self, items: DataFrame, extracted_at: _dt.datetime | None) -> tuple[str, dict] | None:
        """Compute and write the next fact version without publishing it.

        Only months that hold a key of the batch, or that a batch row belongs
        to, are written; the version takes over all other parts as they are.
        Returns None when the published state already covers this extract,
        which makes repeating a finished run a no-op.
        """
        latest = self.store.latest(FACT_TABLE)
        if latest is None:
            raise RuntimeError("the item fact has no stored state; build it in full first")
        done = _ts(latest["note"].get("extracted_at"))
        if done is not None and extracted_at is not None and extracted_at <= done:
            return None
        path, parts, mark = self._stored_months(latest)
        before = _totals(parts)["row_count"]
        fresh = items.where(F.col("created_at") > ntz_literal(mark))
        batch = self.models(fresh).fct_order_items.distinct()
        batch = self.store.read_path(self.store.stage(batch, "batches"), batch.schema)
        counted = batch.agg(F.count(F.lit(1)).alias("rows"), F.count(KEY).alias("keyed")).collect()[0]
        if counted["rows"]:
            path, parts = self._stage_upsert(parts, batch)
        totals = _totals(parts)
        # Every batch key either replaces all target rows holding it (no change
        # in row count) or is inserted once, so the growth counts the inserts.
        unkeyed = counted["rows"] - counted["keyed"]
        inserted = totals["row_count"] - before - unkeyed
        note = {
            "kind": "incremental",
            "extracted_at": extracted_at,
            "mark_before": mark,
            "batch_rows": counted["rows"],
            "keys_replaced": counted["keyed"] - inserted,
            "keys_inserted": inserted,
            **totals,
        }
        return path, note

    def _stored_months(self, version: dict) -> tuple[str, dict[str, dict], _dt.datetime]:
        """Folder, month parts and mark of a version; a fact copied from elsewhere is first split by month."""
        path, parts = version["path"], version["note"].get("parts")
        if parts is None:
            path, parts = self._stage_months(self.store.read_version(version))
        return path, parts, _totals(parts)["mark_after"]

    def _read_months(self, parts: dict[str, dict], schema: T.StructType) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], schema)
        return self.store.read_path([part["path"] for part in parts.values()], schema)

    def _held_keys(self, parts: dict[str, dict], keys: DataFrame) -> DataFrame:
        """Which of the given item keys are stored: key, month and number of rows (``copies``).

        Only months whose key range holds one of the keys are looked at, and of
        those only the key column. Keys are issued roughly in the order of
        creation, so a small batch leaves most months unread.
        """
        spans = [{"month": m, "lo": p["first_key"], "hi": p["last_key"]} for m, p in parts.items()]
        ranges = F.from_json(F.lit(json.dumps(spans)), "array<struct<month:string,lo:bigint,hi:bigint>>")
        near = F.filter(ranges, lambda r: F.col(KEY).between(r["lo"], r["hi"]))
        months = {r[0] for r in keys.select(F.explode(near["month"])).distinct().collect()}
        schema = T.StructType([T.StructField(KEY, T.LongType()), T.StructField("order_date", T.DateType())])
        stored = self._read_months({m: parts[m] for m in months}, schema)
        held = stored.join(keys.select(KEY), KEY, "left_semi").groupBy(KEY, _order_month()).agg(
            F.count(F.lit(1)).alias("copies"))
        return self.store.read_path(self.store.stage(held, "batches"), held.schema)

    def _stage_rewrite(
        self, parts: dict[str, dict], touched: set[str], held: DataFrame, rows: DataFrame
    ) -> tuple[str, dict[str, dict]]:
        """Write the touched months with ``rows`` in place of those of the held keys.

        Returns the folder and all parts of the next version. Stored rows that stay
        are neither shuffled by key nor by month, unless too many keys are replaced.
        """
        old = {m: p for m, p in parts.items() if m in touched}
        keys, patches = held.select(KEY), {m: p.get("patches", 0) + 1 for m, p in old.items()}
        if held.count() <= SENT_KEYS:
            keys = F.broadcast(keys)
        else:
            patches = dict.fromkeys(patches, MAX_PATCHES)

        def staying(months: dict[str, dict]) -> DataFrame:
            return self._read_months(months, rows.schema).join(keys, KEY, "left_anti").select(*rows.columns)

        worn = {m: p for m, p in old.items() if patches[m] >= MAX_PATCHES}
        fresh = {m: p for m, p in old.items() if m not in worn}
        path, written = self._stage_months(
            rows.unionByName(staying(worn)) if worn else rows, staying(fresh) if fresh else None)
        written = {m: p | {"patches": patches[m]} if m in fresh else p for m, p in written.items()}
        return path, {m: p for m, p in parts.items() if m not in touched} | written

    def _stage_upsert(self, parts: dict[str, dict], batch: DataFrame) -> tuple[str, dict[str, dict]]:
        """Write the months that a batch touches; returns the folder and all parts of the next version."""
        held = self._held_keys(parts, batch)
        touched = {r[0] for r in held.select("order_month").union(batch.select(_order_month())).distinct().collect()}
        copies = held.groupBy(KEY).agg(F.sum("copies").alias("copies"))
        return self._stage_rewrite(parts, touched, held, incremental.upserted_rows(batch, copies, KEY))

    def rows_of(self, keys: DataFrame, version: dict, schema: T.StructType) -> DataFrame:
        """The rows that a version of the fact holds for the given item keys."""
        _, parts, _ = self._stored_months(version)
        held = {r[0] for r in self._held_keys(parts, keys).select("order_month").distinct().collect()}
        return self._read_months({m: parts[m] for m in held}, schema).join(keys, KEY, "left_semi").select(*schema.names)

    def reload(self, keys: DataFrame, rows: DataFrame, kind: str, **about) -> None:
        """Replace all stored rows of the given item keys by ``rows`` and publish the result.

        ``rows`` are fact rows of these keys only; a key without any disappears.
        Removed and added rows are compared as multisets first. Months where
        they are the same keep their files, and if all are, nothing is written.
        ``kind`` and ``about`` go into the version's note.
        """
        latest = self.store.latest(FACT_TABLE)
        path, parts, _ = self._stored_months(latest)
        old = self.rows_of(keys, latest, rows.schema)
        signed = rows.withColumn("sign", F.lit(1)).unionByName(old.withColumn("sign", F.lit(-1)))
        changed = signed.groupBy(*rows.columns).agg(F.sum("sign").alias("sign")).where("sign <> 0")
        touched = {r[0] for r in changed.select(_order_month()).distinct().collect()}
        if touched:
            added = rows.where(_order_month().isin(sorted(touched)))
            path, parts = self._stage_rewrite(parts, touched, keys, added)
        elif not about:
            return
        kept = {"extracted_at": latest["note"].get("extracted_at")}
        self.store.publish(FACT_TABLE, path, {"kind": kind, **kept, **about, **_totals(parts)})

    def backfill(self, items: DataFrame, first: _dt.date, last: _dt.date) -> None:
        """Load every item again that has a stored or a current row dated in a window.

        ``items`` is the order-item source as it is now. All stored rows of such
        an item give way to all its current rows, wherever these are dated, so
        an item that moved into or out of the window is neither lost nor doubled.
        Items without a row in the window stay as stored.
        """
        latest = self.store.latest(FACT_TABLE)
        _, parts, _ = self._stored_months(latest)
        near = {m: p for m, p in parts.items() if f"{first:%Y-%m}" <= m <= f"{last:%Y-%m}"}
        inside = F.col("order_date").between(first, last)
        schema = T.StructType([T.StructField(KEY, T.LongType()), T.StructField("order_date", T.DateType())])
        stored = self._read_months(near, schema).where(inside).select(KEY)
        start, end = (_dt.datetime.combine(day, _dt.time()) for day in (first, last + _dt.timedelta(days=1)))
        created = (F.col("created_at") >= ntz_literal(start)) & (F.col("created_at") < ntz_literal(end))
        wanted = items.where(created).select(F.col("id").alias(KEY)).union(stored).distinct()
        wanted = items.join(wanted.withColumnRenamed(KEY, "id"), "id", "left_semi").select(*items.columns)
        rows = self.models(wanted).fct_order_items
        rows = self.store.read_path(self.store.stage(rows, "batches"), rows.schema)
        # An item whose only row in the window has no order is no fact row, and so no reason to load it again.
        keys = rows.where(inside).select(KEY).union(stored).distinct()
        keys = self.store.read_path(self.store.stage(keys, "batches"), keys.schema)
        self.reload(keys, rows.join(keys, KEY, "left_semi").select(*rows.columns), "backfill")

    def sync(self, items: DataFrame) -> None:
        """Load exactly the items whose source rows are new, changed or gone since the last sync.

        Each version of the fact names the digests of the source it was loaded
        from, so both move on together or not at all. Nothing is missed for being
        late, undated or changed after its creation; items that are unchanged keep
        what they were loaded with. A fact without such digests is built in full.
        """
        digests = incremental.row_digests(items)
        path = self.store.stage(digests, "source_digests")
        latest = self.store.latest(FACT_TABLE)
        known = latest["note"].get("digests") if latest else None
        if known is None:
            self.build_full(items, digests=path)
            return
        now, before = (self.store.read_path(p, digests.schema) for p in (path, known))
        changed = incremental.changed_keys(now, before)
        changed = self.store.read_path(self.store.stage(changed, "batches"), changed.schema)
        if changed.isEmpty():
            return
        rows = self.models(items.join(changed, "id", "left_semi").select(*items.columns)).fct_order_items
        rows = self.store.read_path(self.store.stage(rows, "batches"), rows.schema)
        self.reload(changed.withColumnRenamed("id", KEY), rows, "sync", digests=path)

    def commit(self, staged: tuple[str, dict] | None) -> None:
        if staged is not None:
            self.store.publish(FACT_TABLE, *staged)

    def run(self, items: DataFrame, extracted_at: _dt.datetime | None) -> None:
        self.commit(self.stage_run(items, extracted_at))

    def replay(self, extracts: list[_dt.datetime] | None = None) -> DataFrame:
        """Full first build if nothing is stored, then one run per extract in time order.

        Runs already published are skipped, so calling this again after a
        stop resumes where the last complete run ended.
        """
        if not self.store.exists(FACT_TABLE):
            self.build_full()
        for extracted_at in extracts if extracts is not None else extract_times(self.changes):
            self.run(self.current_items(extracted_at), extracted_at)
        return self.fact()

    def run_log(self) -> DataFrame:
        rows = [
            tuple(_ts(v.get(c)) if c.startswith(("mark", "extracted")) else v.get(c)
                  for c in RUN_LOG_SCHEMA.fieldNames())
            for v in (h["note"] for h in self.store.history(FACT_TABLE))
            if v.get("kind") == "incremental"
        ]
        return self.spark.createDataFrame(rows, RUN_LOG_SCHEMA)


def _job(spark: SparkSession, location: str, name: str) -> ItemFactJob:
    return ItemFactJob(spark, location, job_folder(spark, name))


def item_source_current(spark: SparkSession, location: str) -> DataFrame:
    """Order items after every later extract has replaced the reads it supersedes."""
    return incremental.overlay_changes(
        read_source(spark, location, "order_items"), read_source(spark, location, "order_item_changes")
    )


def incremental_filter(spark: SparkSession, location: str) -> DataFrame:
    """Current staged items newer than the full-build fact's newest item."""
    target = Models(spark, location).fct_order_items
    source = stg_order_items(item_source_current(spark, location))
    return incremental.newer_than(source, target, "item_created_at")


def _latest_change_items(spark: SparkSession, location: str) -> DataFrame:
    changes = read_source(spark, location, "order_item_changes")
    return incremental.latest_reads(changes).drop("extracted_at")


def incremental_upsert(spark: SparkSession, location: str) -> DataFrame:
    """The full-build fact with the latest change rows upserted by item key."""
    target = Models(spark, location).fct_order_items
    batch = Models(spark, location, items=_latest_change_items(spark, location)).fct_order_items
    return incremental.upsert(target, batch.distinct(), KEY)


def batch_key_check(spark: SparkSession, location: str) -> DataFrame:
    """Keys of the staged items, taken whole as one batch, with conflicting rows."""
    return incremental.batch_key_check(Models(spark, location).stg_order_items, KEY)


def fct_order_items_incremental(spark: SparkSession, location: str) -> DataFrame:
    """One run: the full-build fact as stored state, then the current source."""
    job = _job(spark, location, "fct_order_items_incremental")
    job.build_full()
    times = extract_times(job.changes)
    job.run(job.current_items(), times[-1] if times else None)
    return job.fact()


def fct_order_items_empty_target(spark: SparkSession, location: str) -> DataFrame:
    """One run into an existing but empty fact, from the latest change rows."""
    job = _job(spark, location, "fct_order_items_empty_target")
    job.create_empty()
    job.run(_latest_change_items(spark, location), None)
    return job.fact()


BACKFILL_WINDOW = (_dt.date(2026, 1, 1), _dt.date(2026, 6, 30))


def item_fact_backfill(
    spark: SparkSession, location: str, window: tuple[_dt.date, _dt.date] = BACKFILL_WINDOW
) -> DataFrame:
    """The fact of one incremental run, repaired for a window of order dates.

    Late, undated and changed items that the mark filter missed are loaded from
    the current source, without a full refresh.
    """
    job = _job(spark, location, "item_fact_backfill")
    job.build_full()
    times = extract_times(job.changes)
    job.run(job.current_items(), times[-1] if times else None)
    job.backfill(job.current_items(), *window)
    return job.fact()


def item_fact_full_refresh(spark: SparkSession, location: str) -> DataFrame:
    """The fact rebuilt in full over the current source, replacing the stored state."""
    job = _job(spark, location, "item_fact_full_refresh")
    job.build_full(job.current_items())
    return job.fact()


def item_fact_incremental_replay(spark: SparkSession, location: str) -> DataFrame:
    """The fact as the schedule leaves it: full build, then one run per extract."""
    return _job(spark, location, "item_fact_incremental_replay").replay()


def incremental_run_log(spark: SparkSession, location: str) -> DataFrame:
    """Marks, batch size and keys replaced or inserted for each scheduled run."""
    job = _job(spark, location, "incremental_run_log")
    job.replay()
    return job.run_log()


def incremental_skipped_rows(spark: SparkSession, location: str) -> DataFrame:
    """Per scheduled run, the change rows of its extract that the mark filter skips.

    Each row of an extract is compared with the mark in force for that run
    (from the run log): ``late`` when created before the mark, ``tied`` when
    created exactly at it, ``undated`` without a creation time. These rows
    never reach the fact incrementally; only a full refresh picks them up.
    """
    job = _job(spark, location, "incremental_skipped_rows")
    job.replay()
    marks = job.run_log().select("extracted_at", "mark_before")
    feed = job.changes.select("extracted_at", "id", "created_at").distinct()
    reason = (
        F.when(F.col("created_at").isNull(), F.lit("undated"))
        .when(F.col("created_at") < F.col("mark_before"), F.lit("late"))
        .when(F.col("created_at") == F.col("mark_before"), F.lit("tied"))
    )
    return (
        feed.join(marks, "extracted_at", "inner")
        .select("extracted_at", reason.alias("reason"), "id")
        .where(F.col("reason").isNotNull())
        .groupBy("extracted_at", "reason")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("id").alias("items"))
    )


def incremental_missed_changes(spark: SparkSession, location: str) -> DataFrame:
    """Keys where one incremental run and a full refresh disagree.

    Both sides are tagged; one aggregate over all columns, to which repeated
    rows add nothing, finds rows present on one side only, and a second per
    key names the disagreement.
    """
    inc = fct_order_items_incremental(spark, location).withColumn("_side", F.lit(1))
    full = item_fact_full_refresh(spark, location).withColumn("_side", F.lit(2))
    cols = [c for c in inc.columns if c != "_side"]
    rows = inc.unionByName(full).groupBy(*cols).agg(F.bit_or("_side").alias("_sides"))
    per_key = rows.groupBy(KEY).agg(
        F.bit_or("_sides").alias("_key_sides"),
        F.min("_sides").alias("_least"),
    )
    reason = (
        F.when(F.col("_key_sides") == 2, F.lit("missing"))
        .when(F.col("_key_sides") == 1, F.lit("unexpected"))
        .when(F.col("_least") != 3, F.lit("stale"))
    )
    return per_key.select(KEY, reason.alias("reason")).where(F.col("reason").isNotNull())


def fact_drift(spark: SparkSession, location: str) -> DataFrame:
    """Orders whose rebuilt revenue differs from the incremental item fact's."""
    incremental_fact = fct_order_items_incremental(spark, location)
    rebuilt = Models(spark, location, items=item_source_current(spark, location)).fct_orders
    order_side = (
        rebuilt.where(F.col("order_key").isNotNull())
        .groupBy("order_key")
        .agg(F.max("total_revenue").alias("order_fact_revenue"))
    )
    item_side = incremental_fact.groupBy("order_key").agg(
        F.sum("sale_price").cast("decimal(22,2)").alias("item_fact_revenue")
    )
    joined = order_side.join(item_side, "order_key", "left")
    return joined.where(
        ~F.col("order_fact_revenue").eqNullSafe(F.col("item_fact_revenue"))
    ).select("order_key", "order_fact_revenue", "item_fact_revenue")


def _replayed(spark: SparkSession, location: str, name: str) -> tuple[ItemFactJob, DataFrame]:
    job = _job(spark, location, name)
    return job, job.replay()


def category_margin_after_replay(spark: SparkSession, location: str) -> DataFrame:
    """The category margin mart over the incrementally loaded fact."""
    _, fact = _replayed(spark, location, "category_margin_after_replay")
    return marts.mart_product_category_margin(fact)


def segment_revenue_after_replay(spark: SparkSession, location: str) -> DataFrame:
    """The segment revenue mart over the incrementally loaded fact."""
    job, fact = _replayed(spark, location, "segment_revenue_after_replay")
    customers = job.models(job.current_items()).dim_customers
    return marts.mart_revenue_by_segment(fact, customers)


# Reference SQL (DuckDB dialect, raw tables as views). The scheduled replays
# depend on the number of extracts and are checked against a direct
# re-computation in the tests instead.
_MARK_SQL = "(SELECT coalesce(max(item_created_at), TIMESTAMP '1900-01-01') FROM fct_order_items)"
_CURRENT_FACT_CTES = f"""
cur_staged AS ({staged_items_sql("item_source_current")}),
cur_enriched AS ({enriched_sql("cur_staged")}),
cur_fact AS ({fact_sql("cur_enriched")}),
inc_batch AS ({fact_sql("cur_enriched", distinct=True)} WHERE item_created_at > {_MARK_SQL}),
inc_fact AS ({upsert_sql("fct_order_items", "inc_batch")})"""

ITEM_SOURCE_CURRENT_SQL = with_models("SELECT * FROM item_source_current")
INCREMENTAL_FILTER_SQL = with_models(
    f"SELECT * FROM cur_staged WHERE item_created_at > {_MARK_SQL}", extra=_CURRENT_FACT_CTES
)
_CHANGE_BATCH_CTES = f"""
chg_staged AS ({staged_items_sql("latest_changes")}),
chg_enriched AS ({enriched_sql("chg_staged")}),
chg_batch AS ({fact_sql("chg_enriched", distinct=True)})"""
INCREMENTAL_UPSERT_SQL = with_models(
    upsert_sql("fct_order_items", "chg_batch"), extra=_CHANGE_BATCH_CTES
)
BATCH_KEY_CHECK_SQL = with_models(
    """SELECT order_item_key, count(*) AS distinct_rows, sum(n) AS total_rows
    FROM (SELECT *, count(*) AS n FROM stg_order_items GROUP BY ALL)
    WHERE order_item_key IS NOT NULL GROUP BY order_item_key HAVING count(*) >= 2"""
)
FCT_ORDER_ITEMS_INCREMENTAL_SQL = with_models("SELECT * FROM inc_fact", extra=_CURRENT_FACT_CTES)
FCT_ORDER_ITEMS_EMPTY_TARGET_SQL = with_models(
    "SELECT * FROM chg_batch WHERE item_created_at > TIMESTAMP '1900-01-01'", extra=_CHANGE_BATCH_CTES
)
ITEM_FACT_FULL_REFRESH_SQL = with_models("SELECT * FROM cur_fact", extra=_CURRENT_FACT_CTES)
ITEM_FACT_BACKFILL_SQL = with_models(
    """SELECT * FROM inc_fact WHERE order_item_key NOT IN (SELECT order_item_key FROM reloaded)
    UNION ALL
    SELECT * FROM cur_fact WHERE order_item_key IN (SELECT order_item_key FROM reloaded)""",
    extra=_CURRENT_FACT_CTES
    + """,
reloaded AS (
    SELECT order_item_key FROM (SELECT * FROM inc_fact UNION ALL SELECT * FROM cur_fact)
    WHERE order_date BETWEEN DATE '2026-01-01' AND DATE '2026-06-30')""",
)
INCREMENTAL_MISSED_CHANGES_SQL = with_models(
    """SELECT order_item_key,
           CASE WHEN NOT has_inc THEN 'missing' WHEN NOT has_full THEN 'unexpected' ELSE 'stale' END
               AS reason
    FROM (SELECT order_item_key, bool_or(side = 1) AS has_inc, bool_or(side = 2) AS has_full
          FROM (SELECT order_item_key, 1 AS side FROM inc_fact
                UNION ALL SELECT order_item_key, 2 FROM cur_fact) GROUP BY order_item_key) k
    WHERE NOT has_inc OR NOT has_full
       OR order_item_key IN (SELECT order_item_key FROM
              ((SELECT * FROM inc_fact EXCEPT SELECT * FROM cur_fact)
               UNION (SELECT * FROM cur_fact EXCEPT SELECT * FROM inc_fact)))""",
    extra=_CURRENT_FACT_CTES,
)
FACT_DRIFT_SQL = with_models(
    """SELECT o.order_key, o.order_fact_revenue, i.item_fact_revenue
    FROM (SELECT s.order_key, max(r.total_revenue) AS order_fact_revenue
          FROM stg_orders s
          LEFT JOIN (SELECT order_key, CAST(sum(sale_price) AS DECIMAL(22,2)) AS total_revenue
                     FROM cur_enriched GROUP BY order_key) r ON s.order_key = r.order_key
          WHERE s.order_key IS NOT NULL GROUP BY s.order_key) o
    LEFT JOIN (SELECT order_key, CAST(sum(sale_price) AS DECIMAL(22,2)) AS item_fact_revenue
               FROM inc_fact GROUP BY order_key) i ON o.order_key = i.order_key
    WHERE o.order_fact_revenue IS DISTINCT FROM i.item_fact_revenue""",
    extra=_CURRENT_FACT_CTES,
)
