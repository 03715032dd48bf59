"""Streaming count of change messages per topic and event-time hour.

Replayed reads (the same topic, partition and offset) are dropped within the
watermark; windows accept messages up to ``lateness`` behind the newest event
time seen. Each micro-batch emits the windows it updated (update mode) and the
sink keeps, per window, the row of the newest batch, so the final totals do not
depend on how the stream was split or restarted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from covewise.sources.store import exists


def hourly_counts(stream: DataFrame, lateness: str = "3 days 1 hour") -> DataFrame:
    deduped = stream.withWatermark("timestamp", lateness).dropDuplicatesWithinWatermark(
        ["topic", "partition", "offset"]
    )
    return deduped.groupBy("topic", F.window("timestamp", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("messages")
    ).select("topic", F.col("w.start").alias("window_start"), "messages")


class WindowCountSink:
    """Appends each batch's updated windows under ``root/batch=<id>``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{self.root}/updates/batch={batch_id:012d}"
        )

    def result(self, spark: SparkSession) -> DataFrame:
        path = f"{self.root}/updates"
        if not exists(spark, path):
            return spark.createDataFrame([], "topic string, window_start timestamp, messages long")
        updates = spark.read.parquet(path)
        return updates.groupBy("topic", "window_start").agg(
            F.max_by("messages", "batch_id").alias("messages")
        )


def run_counts(stream: DataFrame, sink: WindowCountSink, checkpoint: str,
               lateness: str = "3 days 1 hour") -> StreamingQuery:
    return (
        hourly_counts(stream, lateness)
        .writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def batch_hourly_counts(events: DataFrame) -> DataFrame:
    """The same totals computed in batch, for checking the stream."""
    distinct = events.dropDuplicates(["topic", "partition", "offset"])
    return distinct.groupBy("topic", F.window("timestamp", "1 hour").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("messages")
    )


__all__ = ["hourly_counts", "WindowCountSink", "run_counts", "batch_hourly_counts"]
