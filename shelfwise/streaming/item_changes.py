"""Change capture: apply the order-item change feed, read as a stream, to the item fact.

Each micro-batch adds its change rows to those seen before, and loads the items
it names again: each gets its newest read, whatever order the files arrive in, or
the rows it started with if that read has no known order. Only order months in
which a row changes are written. A batch's result is published under its id, so a
restarted stream neither skips nor re-applies a change; the checkpoint tells
Spark which files were already consumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.operators import incremental
from shelfwise.plans.loads import FACT_TABLE, INCREMENTAL_UPSERT_SQL, KEY, ItemFactJob
from shelfwise.sources.storage import job_folder
from shelfwise.sources.tables import source_schema, stream_path


class ChangeFeedUpsert:
    """The streaming upsert job with its state under one folder."""

    def __init__(self, spark: SparkSession, location: str, state: str):
        self.spark = spark
        self.location = location
        self.state = state
        self.job = ItemFactJob(spark, location, state)
        self.store = self.job.store

    def _seen(self, changes: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Store a batch's changes; returns the item keys it names and all changes seen so far."""
        done = self.store.latest("changes")
        parts = done["note"]["parts"] if done else {}
        if str(batch_id) not in parts:
            path = self.store.stage(changes.distinct(), "changes")
            parts = parts | {str(batch_id): {"path": path}}
            self.store.publish("changes", path, {"parts": parts})
        own = self.store.read_path(parts[str(batch_id)]["path"], changes.schema)
        return own.select(F.col("id").alias(KEY)).distinct(), self.store.read("changes", changes.schema)

    def apply_batch(self, changes: DataFrame, batch_id: int) -> None:
        versions = self.store.history(FACT_TABLE)
        if versions[-1]["note"].get("batch_id", -1) >= batch_id:
            return
        keys, seen = self._seen(changes, batch_id)
        latest = incremental.latest_reads(seen.join(keys.withColumnRenamed(KEY, "id"), "id", "left_semi"))
        rows = self.job.models(latest.drop("extracted_at")).fct_order_items.distinct()
        start = self.job.rows_of(keys, versions[0], rows.schema)
        loaded = incremental.upsert(start, rows, KEY)
        loaded = self.store.read_path(self.store.stage(loaded, "batches"), rows.schema)
        self.job.reload(keys, loaded, "stream", batch_id=batch_id)

    def start(self, files_per_trigger: int | None = None, **trigger) -> StreamingQuery:
        """Start the stream; by default it consumes what is available now and stops.

        Pass a trigger such as ``processingTime="5 minutes"`` to keep it
        running as new change files arrive.
        """
        if not self.store.exists(FACT_TABLE):
            self.job.build_full()
        reader = self.spark.readStream.schema(source_schema("order_item_changes"))
        if files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", files_per_trigger)
        stream = reader.parquet(stream_path(self.location, "order_item_changes"))
        return (
            stream.writeStream.foreachBatch(self.apply_batch)
            .option("checkpointLocation", f"{self.state}/checkpoint")
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )

    def run(self, files_per_trigger: int | None = None) -> DataFrame:
        """Consume every change available now, then return the stored fact."""
        self.start(files_per_trigger).awaitTermination()
        return self.job.fact()


def stream_item_changes_upsert(spark: SparkSession, location: str) -> DataFrame:
    job = ChangeFeedUpsert(spark, location, job_folder(spark, "stream_item_changes_upsert"))
    return job.run()


# Reference SQL (DuckDB dialect): after the whole feed, the stream's fact is
# the batch upsert of the latest change rows.
STREAM_ITEM_CHANGES_UPSERT_SQL = INCREMENTAL_UPSERT_SQL
