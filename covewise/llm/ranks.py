"""Consecutive numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK_ROWS = 50_000


def number_within(df: DataFrame, group: str, order: list[Column], name: str, rows: int, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each value of ``group``, without gaps.

    ``order`` tells the rows of a group apart. ``rows`` is the table's size. A
    group is never sorted in one task: rows are dealt into chunks by a hash,
    numbered there, and shifted by the sizes of the group's chunks before.
    """
    chunks = max(1, -(-rows // chunk_rows))
    dealt = df.withColumn("_chunk", F.pmod(F.xxhash64(*order), F.lit(chunks)))
    before = Window.partitionBy(group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy(group, "_chunk").count().select(group, "_chunk", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy(group, "_chunk").orderBy(*order)) - 1
    return dealt.join(starts, [group, "_chunk"]).withColumn(name, F.col("_start") + inside).drop("_chunk", "_start")
