"""Consumer monitoring from offset samples: lag per partition and offset rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

PARTITION_KEY = ["consumer_group", "topic", "partition"]


def consumer_lag(samples: DataFrame) -> DataFrame:
    """Lag at each partition's latest sample, banded, with the topic total.

    The latest sample is taken with an aggregate (``max_by``), so a partition
    with many samples is combined map-side.
    """
    latest = samples.groupBy(*PARTITION_KEY).agg(
        F.max_by(F.struct("ts", "end_offset", "committed_offset"), "ts").alias("s")
    ).select(*PARTITION_KEY, "s.ts", "s.end_offset", "s.committed_offset")
    lag = (F.col("end_offset") - F.col("committed_offset")).alias("lag")
    with_lag = latest.select(*PARTITION_KEY, "ts", lag)
    band = (
        F.when(F.col("lag").isNull(), None)
        .when(F.col("lag") < 100, "ok")
        .when(F.col("lag") < 1000, "warning")
        .otherwise("critical")
    )
    totals = with_lag.groupBy("consumer_group", "topic").agg(F.sum("lag").alias("topic_lag"))
    return with_lag.join(totals, ["consumer_group", "topic"], "left").select(
        *PARTITION_KEY, "ts", "lag", band.alias("band"), "topic_lag"
    )


def ingest_rate(samples: DataFrame) -> DataFrame:
    """Per-second growth of produced and committed offsets between consecutive samples.

    Ordering within one partition's series needs a window; the series of one
    topic partition is bounded by the scrape interval (a few hundred samples a
    day), so a hot key cannot exist here.
    """
    distinct = samples.dropDuplicates(PARTITION_KEY + ["ts"])
    w = Window.partitionBy(*PARTITION_KEY).orderBy("ts")
    prev_ts, prev_end, prev_com = F.lag("ts").over(w), F.lag("end_offset").over(w), F.lag("committed_offset").over(w)
    seconds = (F.unix_micros(F.col("ts")) - F.unix_micros(prev_ts)) / 1e6
    staged = distinct.select(
        *PARTITION_KEY, "ts", seconds.alias("seconds"),
        (F.col("end_offset") - prev_end).alias("d_end"),
        (F.col("committed_offset") - prev_com).alias("d_com"),
    )
    return staged.where(F.col("seconds").isNotNull()).select(
        *PARTITION_KEY, "ts", "seconds",
        F.try_divide(F.col("d_end").cast("double"), F.col("seconds")).alias("produce_rate"),
        F.try_divide(F.col("d_com").cast("double"), F.col("seconds")).alias("commit_rate"),
    )


CONSUMER_LAG_SQL = """
WITH s AS (SELECT DISTINCT * FROM offset_samples),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY consumer_group, topic, "partition" ORDER BY ts DESC) AS rn FROM s)
  WHERE rn = 1),
l AS (SELECT consumer_group, topic, "partition", ts, end_offset - committed_offset AS lag FROM latest)
SELECT consumer_group, topic, "partition", ts, lag,
  CASE WHEN lag IS NULL THEN NULL WHEN lag < 100 THEN 'ok' WHEN lag < 1000 THEN 'warning' ELSE 'critical' END AS band,
  sum(lag) OVER (PARTITION BY consumer_group, topic) AS topic_lag
FROM l
"""

INGEST_RATE_SQL = """
WITH s AS (SELECT DISTINCT * FROM offset_samples),
d AS (
  SELECT consumer_group, topic, "partition", ts,
    epoch_us(ts) - epoch_us(lag(ts) OVER w) AS dus,
    end_offset - lag(end_offset) OVER w AS d_end,
    committed_offset - lag(committed_offset) OVER w AS d_com
  FROM s WINDOW w AS (PARTITION BY consumer_group, topic, "partition" ORDER BY ts))
SELECT consumer_group, topic, "partition", ts, dus / 1e6 AS seconds,
  d_end / (dus / 1e6) AS produce_rate, d_com / (dus / 1e6) AS commit_rate
FROM d WHERE dus IS NOT NULL
"""
