"""Ordered operations within a group, split into chunks so no group lands in one task.

Rows of a group are cut into chunks of consecutive order values
(``order div chunk_size``). Work inside a chunk runs in parallel; only one
small summary row per chunk is ordered across the whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

CHUNK = 4096


def fill_down_up(df: DataFrame, group: str, order: str, columns: dict[str, str], chunk: int = CHUNK) -> DataFrame:
    """For each ``out: src`` pair: ``src`` if present, else the nearest earlier value in
    the group by ``order``, else the nearest later one.

    Chunk summaries (last and first present value per chunk) carry values into
    chunks that have none; within a chunk an ordinary running window fills.
    """
    ck = F.floor(F.col(order) / chunk).alias("_chunk")
    base = df.withColumn("_chunk", ck)
    aggs = []
    for out, src in columns.items():
        present = F.col(src).isNotNull()
        aggs += [F.max_by(F.col(src), F.when(present, F.col(order))).alias(f"_last_{out}"),
                 F.min_by(F.col(src), F.when(present, F.col(order))).alias(f"_first_{out}")]
    summary = base.groupBy(group, "_chunk").agg(*aggs)
    before = Window.partitionBy(group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(group).orderBy("_chunk").rowsBetween(1, Window.unboundedFollowing)
    carry = summary.select(
        group, "_chunk",
        *[F.last(f"_last_{out}", True).over(before).alias(f"_in_{out}") for out in columns],
        *[F.first(f"_first_{out}", True).over(after).alias(f"_up_{out}") for out in columns],
    )
    down = Window.partitionBy(group, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    up = Window.partitionBy(group, "_chunk").orderBy(order).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    joined = base.join(carry, [group, "_chunk"], "left")
    out_cols = [
        F.coalesce(F.last(F.col(src), True).over(down), F.col(f"_in_{out}"),
                   F.first(F.col(src), True).over(up), F.col(f"_up_{out}")).alias(out)
        for out, src in columns.items()
    ]
    helper = [c for c in joined.columns if c.startswith("_in_") or c.startswith("_up_")] + ["_chunk"]
    return joined.select(*[c for c in df.columns], *out_cols).drop(*[c for c in helper if c in df.columns])


def positions(df: DataFrame, group: str, order: str, chunk: int = CHUNK) -> DataFrame:
    """Adds ``position``: 1, 2, ... by ``order`` within ``group``.

    Rows are numbered within chunks, and each chunk is offset by the row count
    of the group's earlier chunks (one summary row per chunk).
    """
    base = df.withColumn("_chunk", F.floor(F.col(order) / chunk))
    counts = base.groupBy(group, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(group, "_chunk", F.coalesce(F.sum("_n").over(
        Window.partitionBy(group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    within = Window.partitionBy(group, "_chunk").orderBy(order)
    return (base.join(offsets, [group, "_chunk"], "left")
            .withColumn("position", F.col("_off") + F.row_number().over(within))
            .drop("_chunk", "_off"))


def first_n(df: DataFrame, group: list[str], order: str, n: int, chunk: int = CHUNK) -> DataFrame:
    """The first ``n`` rows of each group by ``order`` (with ``rank``); chunks are
    trimmed to ``n`` rows first, so the final ordering sees at most ``n`` rows per chunk."""
    base = df.withColumn("_chunk", F.floor(F.col(order) / chunk))
    local = base.withColumn("_r", F.row_number().over(Window.partitionBy(*group, "_chunk").orderBy(order)))
    trimmed = local.where(F.col("_r") <= n).drop("_r", "_chunk")
    ranked = trimmed.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(order)))
    return ranked.where(F.col("rank") <= n)
