"""The offline landing table as it grows by partner uploads.

The table is the records it began with and one folder for every batch appended since. Each appended
record carries the hash of its business key, and the keys of the first records are stored once, so the
duplicate check and the next serial id read two narrow columns and never the wide table.

A batch is one write. It counts once Spark has marked its folder as complete: what a stopped run left is
ignored, and the same uploads can be taken in again. Uploads that were appended before insert nothing,
because their keys are stored. Serial ids continue after the greatest stored one, so only one ingest
may run on a table at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covewise.operators import ingest
from covewise.sources.folders import complete_folders
from covewise.sources.tables import OFFLINE_OBJECTS

BATCH_COLUMNS = [*OFFLINE_OBJECTS.fieldNames(), "business_key", "upload_id", "sheet_row"]


class OfflineTable:
    """``root`` is the table's own folder, new or from earlier uploads; ``first`` holds the records it began with."""

    def __init__(self, spark: SparkSession, root: str, first: DataFrame):
        self.spark = spark
        self.root = root.rstrip("/")
        self.first = first.select(*OFFLINE_OBJECTS.fieldNames())

    def _batches(self) -> DataFrame | None:
        folders = complete_folders(self.spark, f"{self.root}/batches")
        return self.spark.read.parquet(*folders) if folders else None

    def records(self) -> DataFrame:
        """Every record of the table."""
        added = self._batches()
        return self.first if added is None else self.first.unionByName(added.select(*self.first.columns))

    def index(self) -> DataFrame:
        """``business_key, offline_id`` of every record."""
        if not complete_folders(self.spark, f"{self.root}/first_keys"):
            ingest.key_index(self.first).write.parquet(f"{self.root}/first_keys/{uuid.uuid4().hex[:12]}")
        index = self.spark.read.parquet(complete_folders(self.spark, f"{self.root}/first_keys")[0])
        added = self._batches()
        return index if added is None else index.unionByName(added.select(*index.columns))

    def append(self, records: DataFrame) -> DataFrame:
        """Store one batch of records with ``BATCH_COLUMNS``; returns them as stored."""
        path = f"{self.root}/batches/{uuid.uuid4().hex[:12]}"
        records.select(*BATCH_COLUMNS).write.parquet(path)
        return self.spark.read.parquet(path)
