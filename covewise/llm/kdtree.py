"""Sharding by a k-d tree over metadata, with leaves of equal bytes.

Every text is a point: its size, its bytes per character and its characters per
line. Beginning with one leaf, each leaf is cut along the dimension in which its
texts are spread widest, at the weighted median of their bytes, until leaves are
as small as wanted. All leaves of a level are cut together. A median is searched
in histograms of 4,096 bins that narrow down on it, so that only one row per leaf
and pass reaches the driver.

Within a bin of the dimension, texts are ordered by a hash of the text and then
of the id. Copies of a text therefore lie side by side, and a cut that falls among
them moves to their nearer end. Only copies that together outweigh a twentieth of
a shard may be cut apart, since shards would differ too much otherwise.

Ties are texts of equal place; the hashes order them. Repeated rows are copies like
any others. Long texts are measured whole.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from covewise.llm.ranks import number_within
from covewise.session import ensure_checkpoint_dir

TOLERANCE = 0.001  # of a leaf's bytes, within which a cut may miss the median
COPIES_SHARE = 0.05  # of a shard's bytes, up to which copies of a text stay together
BIN_BITS, KEY_BITS, ID_BITS = 12, 60, 20  # 20 bits each for place, text and id
SHARDS = 16


def _share(value: Column, most: float) -> Column:
    """A value from 0 to ``most`` as one of 2**20 places."""
    return F.least(F.floor(value / F.lit(most) * (1 << 20)), F.lit((1 << 20) - 1)).cast("long")


def describe_texts(docs: DataFrame) -> DataFrame:
    """``doc_id, size, text_crc32, places, rest``: bytes and one, checksum, place in each dimension, and order within a place."""
    text = F.coalesce("text", F.lit(""))
    size, chars = F.octet_length(text), F.length(text)
    lines = 1 + chars - F.length(F.replace(text, F.lit("\n"), F.lit("")))
    low = F.lit((1 << 20) - 1).cast("long")
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (size + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.array(_share(F.log2(size + 1), 32), _share(size / F.greatest(chars, F.lit(1)), 4.001), _share(F.log2(1 + chars / lines), 32)).alias("places"),
        F.shiftleft(F.xxhash64(text).bitwiseAND(low), 20).bitwiseOR(F.xxhash64("doc_id").bitwiseAND(low)).alias("rest"))


def _table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small table with one row per leaf."""
    names = [c.split()[0] for c in schema.split(", ")]
    text = json.dumps([dict(zip(names, r, strict=True)) for r in rows])
    return F.broadcast(spark.range(1).select(F.inline(F.from_json(F.lit(text), f"array<struct<{schema.replace(' ', ':').replace(',:', ',')}>>"))))


def _cuts(points: DataFrame, leaves: dict[int, int], tolerance: float) -> tuple[dict[int, int], dict[int, int]]:
    """Widest dimension and cut of each leaf that is to become more than one shard."""
    spark = points.sparkSession
    wanted = _table(spark, [(k,) for k, n in leaves.items() if n > 1], "node long")
    ranges = [F.max(F.col("places")[d]) - F.min(F.col("places")[d]) for d in range(3)]
    spread = points.join(wanted, "node").groupBy("node").agg(F.array(*ranges).alias("ranges"), F.sum("size").alias("bytes")).collect()
    widest = {r.node: r.ranges.index(max(r.ranges)) for r in spread}
    goal = {r.node: r.bytes * (leaves[r.node] // 2) / leaves[r.node] for r in spread}
    slack = {r.node: r.bytes * tolerance for r in spread}
    low, below, cut = dict.fromkeys(goal, 0), dict.fromkeys(goal, 0), {}
    for shift in range(KEY_BITS - BIN_BITS, -1, -BIN_BITS):
        left = [(k, widest[k], low[k], goal[k] - below[k]) for k in goal if k not in cut]
        if not left:
            break
        key = F.shiftleft(F.get("places", F.col("dim")), 40).bitwiseOR(F.col("rest"))
        inside = points.join(_table(spark, left, "node long, dim int, low long, goal double"), "node").withColumn(
            "bin", F.shiftright(key - F.col("low"), shift)).where((key >= F.col("low")) & (F.col("bin") < 1 << BIN_BITS))
        bins = inside.groupBy("node", "goal", "bin").agg(F.sum("size").alias("bytes"))
        upto = F.sum("bytes").over(Window.partitionBy("node").orderBy("bin"))
        found = bins.withColumn("upto", upto).where(F.col("upto") >= F.col("goal")).groupBy("node").agg(
            F.min(F.struct("bin", "upto", "bytes")).alias("at")).collect()
        for r in found:
            before, after = r.at.upto - r.at.bytes, r.at.upto
            start = low[r.node] + (r.at.bin << shift)
            aim = goal[r.node] - below[r.node]
            if shift == 0 or min(aim - before, after - aim) <= slack[r.node]:
                cut[r.node] = start if aim - before <= after - aim else start + (1 << shift)
            low[r.node], below[r.node] = start, below[r.node] + before
    return widest, _beside_copies(points, widest, cut, {r.node: COPIES_SHARE * r.bytes / leaves[r.node] for r in spread})


def _beside_copies(points: DataFrame, widest: dict[int, int], cut: dict[int, int], most: dict[int, float]) -> dict[int, int]:
    """The cuts, moved to the nearer end of the copies they fall among, where those have at most ``most`` bytes."""
    among = [(k, widest[k], at) for k, at in cut.items() if at % (1 << ID_BITS)]
    if not among:
        return cut
    key = F.shiftleft(F.get("places", F.col("dim")), 40).bitwiseOR(F.col("rest"))
    copies = points.join(_table(points.sparkSession, among, "node long, dim int, cut long"), "node").where(
        F.shiftright(key, ID_BITS) == F.shiftright("cut", ID_BITS))
    below = F.sum(F.when(key < F.col("cut"), F.col("size")).otherwise(0))
    moved = dict(cut)
    for r in copies.groupBy("node").agg(below.alias("below"), F.sum("size").alias("bytes")).collect():
        if r.bytes <= most[r.node]:
            first = cut[r.node] >> ID_BITS << ID_BITS
            moved[r.node] = first if 2 * r.below <= r.bytes else first + (1 << ID_BITS)
    return moved


def shard_by_tree(docs: DataFrame, target_bytes: int | None = None, shards: int | None = None, tolerance: float = TOLERANCE) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row; give the bytes or the number of shards.

    A missing text counts as empty. Slots number the rows of a shard from 0.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    points = describe_texts(docs).withColumn("node", F.lit(0).cast("long")).checkpoint()
    total = points.agg(F.count("*").alias("rows"), F.coalesce(F.sum("size"), F.lit(0)).alias("bytes")).first()
    leaves = {0: shards or max(1, -(-total.bytes // (target_bytes or max(1, total.bytes))))}
    node = F.col("node")
    while total.rows and max(leaves.values()) > 1:
        widest, cut = _cuts(points, leaves, tolerance)
        # a leaf is named by the first shard that it will hold; the upper part moves on by the shards below it
        moves = _table(spark, [(k, widest[k], cut[k], leaves[k] // 2) for k in cut], "node long, dim int, cut long, step long")
        key = F.shiftleft(F.get("places", F.col("dim")), 40).bitwiseOR(F.col("rest"))
        moved = points.join(moves, "node", "left")
        points = moved.withColumn("node", node + F.when(key >= F.col("cut"), F.col("step")).otherwise(0)).drop("dim", "cut", "step")
        leaves = {a: n for k, m in leaves.items() for a, n in ([(k, m // 2), (k + m // 2, m - m // 2)] if k in cut else [(k, 1)])}
    placed = points.select("doc_id", "size", "text_crc32", "rest", node.cast("int").alias("shard"))
    return number_within(placed, "shard", [F.col("rest"), F.col("doc_id")], "slot", total.rows).select(
        "doc_id", "size", "text_crc32", "shard", F.col("slot").cast("long").alias("slot"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in sixteen shards of nearly equal bytes."""
    out = shard_by_tree(spark.read.parquet(f"{base_dir}/documents.parquet"), shards=SHARDS)
    return out.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
