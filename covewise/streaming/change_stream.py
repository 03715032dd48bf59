"""Continuous, restartable application of the change log (Structured Streaming).

``readStream`` over the change log (Kafka in production, or files with the same
columns) is parsed once per micro-batch. A micro-batch writes, under its own number,
what its messages amount to for each record that they name: the last delete, the
creates after it, and each column's last value with its place in the log. It also writes
the messages that cannot be applied (as JSON lines) and counts per topic. A retried batch
overwrites its own output with the same content, and its cost does not depend on how
long the stream has been running.

``store_tables`` merges these rows and lays them over the tables the stream started from.
Merging gives the same result in any order and any number of times, so files may arrive
shuffled and be read again. Everything is an aggregate that Spark combines before the
shuffle: a record with a large share of all messages is no task of its own.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from covewise.operators import changes as ch
from covewise.sources.tables import CHANGE_EVENTS

FAMILIES = ["contract_headers", "person_objects", "plain_objects", "claims"]
PLACE = ["topic", "partition", "offset"]


class Record:
    """The rules for a single record, one message after the other. Places in the log are ``[offset, partition]``.

    The stream gets the same from aggregates over all records (``record_updates`` and ``merge_updates``).
    """

    def __init__(self, stored: str | None):
        self.deleted, self.creates, self.values, self.loaded_ms = json.loads(stored) if stored else (None, [], {}, None)

    def merge(self, op: str, at: list[int], fields: str, now_ms: int) -> None:
        if self.deleted and at <= self.deleted:
            return
        if op == "d":
            self.deleted = at
            self.creates = [c for c in self.creates if c > at]
            self.values = {f: v for f, v in self.values.items() if v[0] > at}
            self.loaded_ms = self.loaded_ms if self.creates else None
            return
        if op in ("c", "r") and at not in self.creates:
            self.creates.append(at)
            self.loaded_ms = now_ms
        for field, value in json.loads(fields).items():
            if field not in self.values or self.values[field][0] < at:
                self.values[field] = (at, value)

    def stored(self) -> str:
        return json.dumps([self.deleted, self.creates, self.values, self.loaded_ms])

    def update(self) -> dict:
        """Values for a record stored before the log began, and for one that its first create makes."""
        first = min(self.creates, default=None)
        patch = {f: v for f, (_, v) in self.values.items()}
        own = {f: v for f, (at, v) in self.values.items() if first and at >= first}
        return {"deleted": self.deleted is not None, "created": first is not None, "loaded_ms": self.loaded_ms,
                "patch": json.dumps(patch), "own": json.dumps(own)}


class LandingSink:
    """foreachBatch target; keeps its files under ``root``."""

    def __init__(self, root: str, start_state: dict[str, DataFrame]):
        self.root, self.start_state = root.rstrip("/"), start_state

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        mine = lambda kind: f"{self.root}/{kind}/batch={batch_id}"
        loaded = F.lit(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)).cast("timestamp_ntz")
        # parsed once for everything below; a large batch would crowd the memory
        parsed = ch.parse_envelopes(ch.with_routes(batch, batch.sparkSession)).persist(StorageLevel.DISK_ONLY)
        for family in FAMILIES:
            landing = ch.LANDINGS[family]
            updates = ch.record_updates(ch.typed_changes(parsed, landing), landing)
            updates.withColumn("loaded", loaded).write.mode("overwrite").parquet(f"{mine('updates')}/family={family}")
        refused = ch.refused_messages(parsed).select("original_topic", "partition", "offset", F.lit("refused_insert").alias("error_type"),
                                                     F.col("missing_column").alias("refused_column"), "message_value")
        dead = ch.dead_letters(parsed.where(F.col("target_table").isNotNull())).unionByName(refused, allowMissingColumns=True)
        dead = dead.dropDuplicates(["original_topic", "partition", "offset"]).withColumn("failed_at", F.current_timestamp())
        dead.write.mode("overwrite").json(mine("dead_letters"))
        parsed.select(*PLACE, "op", "error_type", "target_table").write.mode("overwrite").parquet(mine("outcomes"))
        parsed.unpersist()
        counts = _counts(batch.sparkSession.read.parquet(mine("outcomes")))
        counts.coalesce(1).write.mode("overwrite").parquet(mine("change_counts"))

    def current(self, family: str) -> DataFrame:
        """The landing tables of a family with all changes so far."""
        landing, start = ch.LANDINGS[family], self.start_state[family]
        updates = start.sparkSession.read.parquet(f"{self.root}/updates/batch=*/family={family}")
        return ch.lay_over(start, ch.merge_updates(updates, landing), landing)

    def store_tables(self, spark: SparkSession) -> dict[str, DataFrame]:
        """Write the nine landing tables, those of a family side by side, in a new folder for the newest batch."""
        newest = spark.read.parquet(f"{self.root}/change_counts").agg(F.max("batch")).first()[0]
        out = {}
        for family in FAMILIES:
            path, group = f"{self.root}/tables/batch={newest}/{family}.parquet", ch.LANDINGS[family].group
            writer = self.current(family).write.mode("overwrite")
            (writer.partitionBy(group) if group else writer).parquet(path)
            out[family] = spark.read.parquet(path).select(*ch.LANDINGS[family].schema.fieldNames())
        return out

    def change_counts(self, spark: SparkSession) -> DataFrame:
        """Messages per topic and outcome over all batches; one that several batches read counts once."""
        return _counts(spark.read.parquet(f"{self.root}/outcomes"))

    def dead_letter_store(self, spark: SparkSession) -> DataFrame:
        """The messages that cannot be applied, once each."""
        return spark.read.json(f"{self.root}/dead_letters").dropDuplicates(["original_topic", "partition", "offset"])


def _counts(outcomes: DataFrame) -> DataFrame:
    return ch.change_stats(None, outcomes.dropDuplicates(PLACE))


def read_change_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
                       kafka_options: dict[str, str] | None = None) -> DataFrame:
    """The change log as a stream with a declared schema.

    ``source`` is a folder (or glob) of Parquet files with the change-log
    columns; with ``kafka_options`` the log is read from Kafka instead.
    """
    if kafka_options:
        raw = spark.readStream.format("kafka").options(**kafka_options).option("startingOffsets", "earliest").load()
        return raw.select(
            "topic", "partition", "offset", "timestamp",
            F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
        )
    reader = spark.readStream.schema(CHANGE_EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def run_change_stream(stream: DataFrame, sink: LandingSink, checkpoint: str,
                      available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start the apply query; with ``available_now`` it stops once the log is drained."""
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
