"""Benchmark passages in a corpus, by the similarity of every window.

A passage leaks if some window of a document, as long as a benchmark item, has
a weighted similarity of 0.8 or more to the item: the five-word shingles that
both hold, by how often, over all that either holds. A document shorter than the
item is one window.

No window is built. A shingle that an item holds c times counts in a window only
if fewer than c equal ones stand before it there, so each occurrence counts for
one range of window starts. Summing up where these ranges begin and end gives the
exact number of shared shingles for every window, in whatever order the parts of
the passage stand. The work follows the shingles shared with items.

Everything is done with DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from covewise.session import ensure_checkpoint_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BROADCAST_ROWS = 1_000_000  # of two dozen bytes each
SPACE = "[ \\t-\\r]+"


def shingle_hashes(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """Hash of every ``words`` consecutive words in lower case; empty for shorter and missing texts."""
    cut = F.split(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), "^[ \\t-\\r]+|[ \\t-\\r]+$", ""), SPACE)
    hashed = F.transform(cut, lambda w: F.xxhash64(w))
    starts = F.when(F.size(cut) >= words, F.sequence(F.lit(1), F.size(cut) - (words - 1))).otherwise(F.array().cast("array<int>"))
    # bound once, so that the words are not cut again for every shingle
    return F.flatten(F.transform(F.array(hashed), lambda h: F.transform(starts, lambda i: F.xxhash64(F.slice(h, i, words)))))


def _most_shared(held: DataFrame) -> DataFrame:
    """``shared, from`` per document row and item: the window with the most shared shingles, the first of equal ones.

    ``held`` has a row per shingle of a document that an item holds too.
    """
    pair = ["doc_id", "row", "item", "length", "n"]  # n and length: shingles of the document and of the item
    last = F.greatest(F.col("n") - F.col("length"), F.lit(0))
    # the occurrence that pushes this one over the item's count, if a window holds both
    before = lambda k: F.when(k >= F.col("times"), F.get("places", k - F.col("times"))).otherwise(F.lit(-1))
    ranges = F.transform("places", lambda at, k: F.struct(
        F.greatest(before(k) + 1, at - F.col("length") + 1, F.lit(0)).alias("first"), F.least(at, last).alias("last")))
    counted = held.groupBy(*pair, "hash", "times").agg(F.sort_array(F.collect_set("at")).alias("places")).select(
        *pair, F.explode(F.filter(ranges, lambda r: r["first"] <= r["last"])).alias("range"))
    steps = counted.select(*pair, F.explode(F.array(
        F.struct(F.col("range.first").alias("from"), F.lit(1).alias("step")),
        F.struct((F.col("range.last") + 1).alias("from"), F.lit(-1).alias("step")))).alias("at")).groupBy(*pair, "at.from").agg(F.sum("at.step").alias("step"))
    shared = F.sum("step").over(Window.partitionBy(*pair).orderBy("from"))
    return steps.withColumn("shared", shared).groupBy(*pair).agg(F.max(F.struct("shared", -F.col("from"))).alias("best")).select(
        *pair, "best.shared", (-F.col("best.col2")).alias("from"))


def _row_key(docs: DataFrame) -> Column:
    return F.xxhash64(docs["doc_id"], docs["text"])


def _leaks(docs: DataFrame, benchmark: DataFrame, least: float) -> DataFrame:
    """The columns of ``find_leaks`` and ``unnamed``, the key of a row without an id."""
    ensure_checkpoint_dir(docs.sparkSession)
    items = benchmark.select("item_id", shingle_hashes(F.col("text")).alias("hashes")).where(F.size("hashes") > 0).select(
        "item_id", F.xxhash64("item_id", "hashes").alias("item"), "hashes").dropDuplicates(["item"]).checkpoint()
    small = lambda df: F.broadcast(df) if df.count() <= BROADCAST_ROWS else df  # else Spark joins by shuffle
    anchors = items.select("item", F.size("hashes").alias("length"), F.explode("hashes").alias("hash")).groupBy("item", "length", "hash").agg(
        F.count("*").cast("int").alias("times")).checkpoint()

    # an outer explode: for the other, Spark would add a filter that hashes every text once more
    held = docs.select("doc_id", _row_key(docs).alias("row"), shingle_hashes(F.col("text")).alias("hashes")).select(
        "doc_id", "row", F.size("hashes").alias("n"), F.posexplode_outer("hashes").alias("at", "hash")).join(small(anchors), "hash")
    window = F.least("n", "length")
    scored = _most_shared(held).withColumn("similarity", F.col("shared") / (window + F.col("length") - F.col("shared"))).where(F.col("similarity") >= least)
    best = F.max(F.struct("similarity", -F.col("from"), window.alias("size"))).alias("best")
    return scored.join(small(items.select("item", "item_id")), "item").groupBy(
        "doc_id", F.when(F.col("doc_id").isNull(), F.col("row")).alias("unnamed"), "item_id").agg(best).select(
        "doc_id", "unnamed", "item_id", "best.similarity", (-F.col("best.col2")).alias("first_word"), (F.col("best.size") + SHINGLE_WORDS - 1).alias("n_words"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """``doc_id, item_id, similarity, first_word, n_words``: the best window of each document and item that match.

    Items shorter than five words have no shingle and match nothing; so do
    missing texts. Rows that share an id count as one document or item. Rows
    without an id are documents of their own, told apart by their texts; their
    leaks are reported with a null ``doc_id``.
    """
    return _leaks(docs, benchmark, least).drop("unnamed")


def drop_leaking_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all columns, whose document holds no benchmark passage."""
    found = _leaks(docs, benchmark, SIMILARITY).select(F.col("doc_id").alias("leaking"), "unnamed").dropDuplicates()
    unnamed = F.when(docs["doc_id"].isNull(), _row_key(docs))
    return docs.join(found, docs["doc_id"].eqNullSafe(found["leaking"]) & unnamed.eqNullSafe(found["unnamed"]), "left_anti")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a benchmark passage, with the item and how similar it is."""
    return find_leaks(spark.read.parquet(f"{base_dir}/documents.parquet"), spark.read.parquet(f"{base_dir}/benchmark.parquet"))
