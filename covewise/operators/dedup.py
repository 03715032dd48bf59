"""Online-wins de-duplication of insured objects across channels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covewise.operators.staging import OBJECT_COLUMNS, STG_OBJECTS_SQL

# The seven-part business key of an insured object.
BUSINESS_KEY = [
    "contract_id", "people_name", "major_name", "company_provider_name",
    "start_date", "end_date", "fee_insurance",
]


def newest_first(ts: Column) -> list[Column]:
    """Sort parts for "greatest timestamp first, NULL before any value"."""
    return [ts.isNotNull(), -F.unix_micros(ts.cast("timestamp"))]


def pick_one(df: DataFrame, keys: list[str], order: list[Column], columns: list[str]) -> DataFrame:
    """Keep, per key, the row that sorts first by ``order``.

    Written as a ``min_by`` aggregate rather than ``row_number`` over a window:
    the aggregate is combined map-side, so one key holding a large share of the
    rows never has to be sorted or buffered in a single task.
    """
    row = F.struct(*[F.col(c) for c in columns])
    return df.groupBy(*keys).agg(F.min_by(row, F.struct(*order)).alias("_row")).select("_row.*")


def winner_order() -> list[Column]:
    """Sort parts that put the object to keep first among those with one business key."""
    return [
        F.when(F.col("source_type") == "online", 0).otherwise(1),
        *newest_first(F.col("modified_at")),
        F.col("contract_object_id"),
        F.col("insurance_type"),
    ]


def dedup_objects(objects: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One object per business key: online before offline, then newest, then smallest id.

    NULL key parts group together and dates compare as full timestamps.
    ``columns`` limits the carried columns to what the caller needs (Catalyst
    cannot prune fields inside the aggregate's row struct by itself).
    """
    keep = columns or OBJECT_COLUMNS
    carried = [c for c in keep if c not in BUSINESS_KEY]
    row = F.struct(*[F.col(c) for c in carried])
    picked = objects.groupBy(*BUSINESS_KEY).agg(F.min_by(row, F.struct(*winner_order())).alias("_row"))
    return picked.select(*[F.col(c) if c in BUSINESS_KEY else F.col("_row")[c].alias(c) for c in keep])


DEDUP_OBJECTS_SQL = f"""
WITH stg AS ({STG_OBJECTS_SQL})
SELECT {", ".join(OBJECT_COLUMNS)} FROM (
  SELECT *, row_number() OVER (
    PARTITION BY {", ".join(BUSINESS_KEY)}
    ORDER BY CASE WHEN source_type = 'online' THEN 0 ELSE 1 END,
             modified_at DESC NULLS FIRST, contract_object_id, insurance_type) AS rn
  FROM stg) WHERE rn = 1
"""
