"""The contract fact stored by start month, refreshed only where its sources changed.

An insured object's business key holds its contract and its start, and a header belongs to one
contract. So the fact rows of one contract and one start month depend on nothing outside the two.
A refresh

1. sums up the staged source rows of every contract and month in one mark (row count and hash sum),
2. compares the marks with those of the refresh before; what differs has to be rebuilt, whether it was
   changed late, deleted, moved to another month or touched through its header only,
3. de-duplicates and joins just these contracts, and writes the months they lie in,
4. lists the folder of every month: new ones for the months written, the earlier ones for all others.

The sources are read once for the marks, with a map-side sum, and once for the changed months.
Nothing is overwritten, and a refresh counts only once its list of months is complete; one that was
stopped is simply run again into a new folder. Folders of earlier refreshes must stay as long as a
list names them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from covewise.functions.keys import date_key
from covewise.operators import dedup, facts, staging

NO_MONTH = 0
HEADER = -1  # stands for the month in the mark of a contract header
HEADER_COLUMNS = ["buyer_name", "buyer_dob", "buyer_phone", "company_sale_name", "branch_sale_name", "amount",
                  "commission", "amount_pay", "contract_id_display"]


def _month(day_key: Column) -> Column:
    return F.coalesce(F.floor(day_key / 100).cast("int"), F.lit(NO_MONTH))


def _digest(columns: list[str]) -> Column:
    # the hash passes over nulls, so their places are hashed as well
    nulls = F.concat(*[F.when(F.col(c).isNull(), "0").otherwise("1") for c in columns])
    return F.sum(F.xxhash64(nulls, *columns).cast("decimal(20,0)")).alias("digest")


def source_marks(objects: DataFrame, headers: DataFrame) -> DataFrame:
    """``contract_id, start_month, n, digest`` of the staged objects, and of each contract's header."""
    count = F.count(F.lit(1)).alias("n")
    of_objects = objects.groupBy("contract_id", "start_month").agg(count, _digest(staging.OBJECT_COLUMNS))
    of_headers = headers.groupBy("contract_id", F.lit(HEADER).alias("start_month")).agg(count, _digest(HEADER_COLUMNS))
    return of_objects.unionByName(of_headers)


def changed_units(marks: DataFrame, earlier: DataFrame) -> DataFrame:
    """Contracts and start months whose fact rows can differ between two states of the sources."""
    undone = earlier.select("contract_id", "start_month", (-F.col("n")).alias("n"), (-F.col("digest")).alias("digest"))
    differ = marks.unionByName(undone).groupBy("contract_id", "start_month").agg(
        F.sum("n").alias("n"), F.sum("digest").alias("digest")).where((F.col("n") != 0) | (F.col("digest") != 0))
    of_headers = differ.where(F.col("start_month") == HEADER).select("contract_id")
    return (
        marks.join(of_headers, "contract_id", "left_semi").select("contract_id", "start_month")
        .unionByName(differ.select("contract_id", "start_month"))
        .where(F.col("start_month") != HEADER).distinct()
    )


def _among(df: DataFrame, units: DataFrame, how: str) -> DataFrame:
    same = df["contract_id"].eqNullSafe(units["contract_id"]) & (df["start_month"] == units["start_month"])
    return df.join(units, same, how)


def _months(spark: SparkSession, root: str) -> dict[int, str]:
    """Folder of every month; a list as short as the time that contracts span."""
    return {r.start_month: r.folder for r in spark.read.parquet(f"{root}/months").collect()}


def _read(spark: SparkSession, folders: list[str], schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_contract_fact(spark: SparkSession, root: str) -> DataFrame:
    """The contract fact as the refresh into ``root`` left it."""
    schema = spark.read.parquet(f"{root}/shape").schema
    return _read(spark, list(_months(spark, root).values()), schema)


def refresh_contract_fact(spark: SparkSession, landing: dict[str, DataFrame], root: str, previous: str | None = None,
                          loaded_at: dt.datetime | None = None) -> DataFrame:
    """Bring the contract fact up to the landing tables; ``root`` is a new folder, ``previous`` that of the last refresh.

    Without ``previous`` every month is built. Rows that did not change keep their ``etl_loaded_at``.
    """
    loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    objects = staging.stg_objects(landing["person_objects"], landing["plain_objects"], landing["offline_objects"])
    objects = objects.withColumn("start_month", _month(date_key(F.col("start_date"))))
    headers = staging.stg_contracts(landing["contract_headers"])
    source_marks(objects, headers).write.parquet(f"{root}/marks")

    months = {}
    if previous:
        changed_units(spark.read.parquet(f"{root}/marks"), spark.read.parquet(f"{previous}/marks")).write.parquet(f"{root}/changed")
        units = spark.read.parquet(f"{root}/changed")
        months = _months(spark, previous)
        touched = [r.start_month for r in units.select("start_month").distinct().collect()]
        objects = _among(objects.where(F.col("start_month").isin(touched)), units, "left_semi")
        headers = headers.join(units.select("contract_id").distinct(), "contract_id", "left_semi")

    rows = facts.fct_contracts(dedup.dedup_objects(objects), headers).select(
        *facts.FCT_CONTRACTS_COLUMNS, F.lit(loaded_at).cast("timestamp_ntz").alias("etl_loaded_at"))
    shape = rows.schema
    rows = rows.withColumn("start_month", _month(F.col("start_date_key")))
    if previous:
        replaced = [months.pop(m) for m in touched if m in months]
        stored = _read(spark, replaced, shape).withColumn("start_month", _month(F.col("start_date_key")))
        rows = rows.unionByName(_among(stored, units, "left_anti"))
    rows.hint("rebalance", F.col("start_month")).write.partitionBy("start_month").parquet(f"{root}/rows")

    written = spark.read.schema(T.StructType([*shape.fields, T.StructField("start_month", T.IntegerType())])).parquet(f"{root}/rows")
    for r in written.select("start_month").distinct().collect():
        months[r.start_month] = f"{root}/rows/start_month={r.start_month}"
    spark.createDataFrame([], shape).write.parquet(f"{root}/shape")
    spark.createDataFrame(list(months.items()), "start_month int, folder string").coalesce(1).write.parquet(f"{root}/months")
    return read_contract_fact(spark, root)
