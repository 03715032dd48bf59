"""Finding the folders that Spark has finished writing."""

from __future__ import annotations

from pyspark.sql import SparkSession


def complete_folders(spark: SparkSession, parent: str) -> list[str]:
    """Sub-folders of ``parent`` whose write was completed, by name."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    marks = hadoop.Path(f"{parent}/*/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
    return sorted(str(f.getPath().getParent()) for f in found or [])
