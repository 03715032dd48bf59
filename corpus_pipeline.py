"""From raw documents to packed training sequences, in five stages.

``run(spark, base_dir)`` reads ``documents`` and applies the stages in order. Each
works on all that the one before kept, written as Parquet and read again, so that
a lost executor costs no more than the stage under way. All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covewise.llm.leaks import drop_leaking_documents
from covewise.llm.likelihood import keep_good_documents
from covewise.llm.packing import pack_documents
from covewise.llm.secrets import mask_secrets
from covewise.llm.simhash import keep_first_of_each_group
from covewise.llm.tokens import tokenizer_file
from covewise.session import new_run_dir


def quality_rules(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that fail the length and repetition rules or read unlike trusted prose."""
    return keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_first_of_each_group(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return drop_leaking_documents(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))


def secret_scan(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Mask secrets; the recorded length follows the text."""
    return mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def packing(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Place every document's tokens in sequences of 1,024."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("secret scan", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    docs, folder = spark.read.parquet(f"{base_dir}/documents.parquet"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage{number}.parquet"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
