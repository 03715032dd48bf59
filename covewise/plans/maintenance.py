"""Table maintenance: composite-key upserts into the wide table and clearing a table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covewise.sources.store import VersionedTable


def upsert_composite(state: DataFrame, rows: DataFrame, keys: list[str], exclude: list[str] | None = None,
                     loaded_at: dt.datetime | None = None) -> DataFrame:
    """Non-null upsert of ``rows`` into ``state`` on several key columns.

    A matching row keeps its values where the new row is NULL; unmatched rows
    are inserted. NULL keys never match (plain equality), so rows with a NULL
    key part are always inserted. Touched rows are stamped ``etl_loaded_at``.
    Columns in ``exclude`` are never overwritten on a match.
    """
    exclude = set(exclude or [])
    loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    value_cols = [c for c in rows.columns if c not in keys]
    old = state.select(*[F.col(c).alias(f"_o_{c}") for c in state.columns])
    new = rows.select(*[F.col(c).alias(f"_n_{c}") for c in rows.columns], F.lit(True).alias("_touched"))
    cond = None
    for k in keys:
        c = old[f"_o_{k}"] == new[f"_n_{k}"]
        cond = c if cond is None else cond & c
    j = old.join(new, cond, "full")
    matched = F.col("_touched").isNotNull() & F.col(f"_o_{keys[0]}").isNotNull()
    out = []
    for k in keys:
        out.append(F.when(F.col("_touched").isNotNull(), F.col(f"_n_{k}")).otherwise(F.col(f"_o_{k}")).alias(k))
    for c in value_cols:
        if c in exclude:
            out.append(F.when(matched, F.col(f"_o_{c}")).otherwise(F.coalesce(F.col(f"_n_{c}"), F.col(f"_o_{c}"))).alias(c))
        else:
            out.append(F.coalesce(F.col(f"_n_{c}"), F.col(f"_o_{c}")).alias(c))
    stamp = F.lit(loaded_at).cast("timestamp_ntz")
    prior = F.col("_o_etl_loaded_at") if "etl_loaded_at" in state.columns else F.lit(None).cast("timestamp_ntz")
    out.append(F.when(F.col("_touched").isNotNull(), stamp).otherwise(prior).alias("etl_loaded_at"))
    return j.select(*out)


def clear_table(spark: SparkSession, table: VersionedTable) -> DataFrame:
    """Empty a versioned table by committing an empty version; report the rows removed.

    Nothing is deleted: earlier versions stay readable, and the new version
    keeps the table's schema.
    """
    current_version = table.latest_before(1 << 62)
    if current_version is None:
        raise ValueError(f"{table.dir} has no committed version to clear")
    current = table.read(current_version)
    removed = current.count()
    table.write(current.limit(0), current_version + 1)
    return spark.createDataFrame([(table.dir.rsplit("/", 1)[-1], removed)], "table_name string, rows_removed long")
