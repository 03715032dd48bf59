"""Versioned Parquet tables in a shared folder.

A micro-batch ``n`` reads the newest committed version older than ``n`` and
writes version ``n``; a retried batch therefore rewrites the same version from
the same input. A version counts as committed once Spark's ``_SUCCESS``
marker exists. No table is ever overwritten while it is being read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def committed_versions(spark: SparkSession, table_dir: str) -> list[int]:
    fs, p = _fs(spark, table_dir)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, name: str, partition_by: list[str] | None = None):
        self.spark = spark
        self.dir = f"{root.rstrip('/')}/{name}"
        self.partition_by = partition_by or []

    def version_path(self, version: int) -> str:
        return f"{self.dir}/v={version:012d}"

    def latest_before(self, version: int) -> int | None:
        older = [v for v in committed_versions(self.spark, self.dir) if v < version]
        return older[-1] if older else None

    def read(self, version: int) -> DataFrame:
        return self.spark.read.parquet(self.version_path(version))

    def read_latest(self) -> DataFrame | None:
        versions = committed_versions(self.spark, self.dir)
        return self.read(versions[-1]) if versions else None

    def write(self, df: DataFrame, version: int) -> None:
        w = df.write.mode("overwrite")
        if self.partition_by:
            w = w.partitionBy(*self.partition_by)
        w.parquet(self.version_path(version))
