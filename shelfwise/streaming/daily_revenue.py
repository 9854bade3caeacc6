"""Streaming daily totals of units, revenue and returned units per item order date.

A streaming aggregation with no watermark keeps one state row per date (a
calendar's worth, bounded by time, not by sales), so late rows and repeats
all count. In complete mode every trigger emits the whole table, which is
published under its batch id; the checkpoint restores the state after a
restart, so no row is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.sources.storage import TableStore, job_folder
from shelfwise.sources.tables import source_schema, stream_path


def daily_totals(items: DataFrame) -> DataFrame:
    return items.groupBy(F.to_date("created_at").alias("order_date")).agg(
        F.count(F.lit(1)).alias("units"),
        F.sum("sale_price").alias("revenue"),
        F.count_if(F.col("returned_at").isNotNull()).alias("returned_units"),
    )


class DailyRevenueStream:
    def __init__(self, spark: SparkSession, location: str, state: str):
        self.spark = spark
        self.location = location
        self.state = state
        self.store = TableStore(spark, state)

    def _publish(self, result: DataFrame, batch_id: int) -> None:
        done = self.store.latest("daily_item_revenue")
        if done is not None and done["note"].get("batch_id", -1) >= batch_id:
            return
        self.store.write(result, "daily_item_revenue", note={"batch_id": batch_id})

    def start(self, **trigger) -> StreamingQuery:
        """Start the stream; by default it consumes what is available now and stops."""
        items = self.spark.readStream.schema(source_schema("order_items")).parquet(
            stream_path(self.location, "order_items")
        )
        return (
            daily_totals(items)
            .writeStream.outputMode("complete")
            .foreachBatch(self._publish)
            .option("checkpointLocation", f"{self.state}/checkpoint")
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )

    def run(self) -> DataFrame:
        self.start().awaitTermination()
        return self.store.read("daily_item_revenue")


def stream_daily_item_revenue(spark: SparkSession, location: str) -> DataFrame:
    return DailyRevenueStream(spark, location, job_folder(spark, "stream_daily_item_revenue")).run()


# Reference SQL (DuckDB dialect): the totals once the whole source has arrived.
STREAM_DAILY_ITEM_REVENUE_SQL = """
SELECT CAST(created_at AS DATE) AS order_date, count(*) AS units,
       CAST(sum(sale_price) AS DECIMAL(22,2)) AS revenue, count(returned_at) AS returned_units
FROM order_items GROUP BY 1"""
