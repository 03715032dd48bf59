"""Batch application of a change log to the online landing tables.

The same per-batch function drives the streaming job
(:mod:`covewise.streaming.change_stream`): a batch job is simply one large
micro-batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covewise.operators import changes as ch
from covewise.session import ensure_checkpoint_dir


def parse_log(spark: SparkSession, events: DataFrame) -> DataFrame:
    """Routed messages of a log, parsed once (repeats are harmless to apply)."""
    routed = ch.with_routes(events, spark).where(F.col("target_table").isNotNull())
    return ch.parse_envelopes(routed)


def read_changes(spark: SparkSession, events: DataFrame, family: str,
                 object_tables: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """A landing family's typed changes, and its messages that cannot be applied, from one reading of the log.

    ``object_tables`` restricts an object family to some of its member tables.
    """
    landing = ch.LANDINGS[family]
    topics = [r.topic for r in ch.ROUTES if r.landing == family
              and (object_tables is None or r.object_table in object_tables)]
    ensure_checkpoint_dir(spark)
    # the topic filter reaches the Parquet scan, so other tables' messages are never parsed;
    # both results are checkpointed, since each is read more than once
    parsed = parse_log(spark, events.where(F.col("topic").isin(*topics))).checkpoint()
    typed = ch.typed_changes(parsed, landing).checkpoint()
    place = ["topic", "partition", "offset"]
    refused = ch.refused_inserts(typed, landing).join(parsed.select(*place, F.col("value").alias("message_value")), place)
    rejected = ch.dead_letters(parsed).unionByName(refused.withColumnRenamed("topic", "original_topic"), allowMissingColumns=True)
    return typed, rejected.dropDuplicates(["original_topic", "partition", "offset"])


def apply_family(spark: SparkSession, events: DataFrame, state: DataFrame, family: str,
                 loaded_at: dt.datetime | None = None, object_tables: list[str] | None = None) -> DataFrame:
    """Apply the log's messages for one landing family to ``state``."""
    typed, _ = read_changes(spark, events, family, object_tables)
    if object_tables is not None:
        state = state.where(F.col(ch.LANDINGS[family].group).isin(*object_tables))
    return ch.apply_changes(state, typed, ch.LANDINGS[family], loaded_at=loaded_at)
