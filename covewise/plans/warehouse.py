"""Warehouse refresh: staging → de-duplication → dimensions → facts → marts → checks.

* :func:`full_refresh` rebuilds every table into a fresh folder. Each layer is
  written once and read back by the next, so the de-duplicated objects are
  computed once for all dimensions and facts.
* :func:`incremental_refresh` takes rows modified after each table's
  high-water mark and replaces them by key (calendar, product and channel are
  always rebuilt).
* :func:`refresh_from_log` first applies a change log to the landing tables.

Nothing is overwritten in place: every run writes a new folder. A run that was stopped
can be started again with the same folder; it goes on after the tables that are finished.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covewise.operators import checks as chk
from covewise.operators import dedup as dd
from covewise.operators import dimensions as dims
from covewise.operators import facts, marts, staging
from covewise.operators.changes import LANDINGS, apply_changes
from covewise.plans import sync
from covewise.sources.folders import complete_folders

LAYERS = {
    "stg_contracts": "staging", "stg_claims": "staging", "stg_objects": "staging",
    "dedup_objects": "intermediate",
    "dim_customer": "warehouse", "dim_insured_person": "warehouse", "dim_product": "warehouse",
    "dim_sales_channel": "warehouse", "dim_date": "warehouse",
    "fct_contracts": "warehouse", "fct_claims": "warehouse",
    "dm_contract_summary": "mart", "dm_profiling_analysis": "mart",
}
TABLE_ORDER = list(LAYERS)
SYNCED = ["contract_headers", "person_objects", "plain_objects", "claims"]

MERGE_KEYS = {
    "fct_contracts": ["source_type", "contract_object_id"],
    "fct_claims": ["claim_id"],
    "dim_customer": ["customer_key"],
    "dim_insured_person": ["insured_person_key"],
    "dm_contract_summary": ["source_type", "contract_object_id"],
    "dm_profiling_analysis": ["claim_id"],
}
HIGH_WATER_COLUMN = {
    "fct_contracts": "modified_at", "fct_claims": "modified_at", "dim_customer": "modified_at",
    "dim_insured_person": "modified_at", "dm_contract_summary": "contract_modified_at",
    "dm_profiling_analysis": "claim_modified_at",
}
EPOCH = dt.datetime(1970, 1, 1)
THREADS = 4


def in_parallel(*thunks, threads: int = THREADS) -> list:
    """Run independent table builds as concurrent Spark jobs; results in order.

    Tables of one layer do not depend on each other, so their jobs can share
    the cluster instead of queueing behind each other.
    """
    with ThreadPoolExecutor(max_workers=threads) as pool:
        return [f.result() for f in [pool.submit(t) for t in thunks]]


class Warehouse:
    """Tables of one refresh, laid out as ``<root>/<layer>/<table>/<attempt>``.

    An attempt counts once Spark has marked it as complete, so what a stopped run
    left behind is never read.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        layer = "landing" if table in SYNCED or table.startswith("rejected_") else LAYERS.get(table, "checks")
        return f"{self.root}/{layer}/{table}"

    def finished(self, table: str) -> str | None:
        """Folder of the table's complete attempt, if there is one."""
        return next(iter(complete_folders(self.spark, self.path(table))), None)

    def write(self, table: str, df: DataFrame | Callable[[], DataFrame]) -> DataFrame:
        """Store a table unless an earlier run has; ``df`` may be a function, called only when needed."""
        if not self.finished(table):
            df = df if isinstance(df, DataFrame) else df()
            df.write.parquet(f"{self.path(table)}/{uuid.uuid4().hex[:12]}")
        return self.read(table)

    def read(self, table: str) -> DataFrame:
        path = self.finished(table)
        if not path:
            raise FileNotFoundError(f"no complete table under {self.path(table)}")
        return self.spark.read.parquet(path)

    def tables(self) -> dict[str, DataFrame]:
        return {t: self.read(t) for t in TABLE_ORDER}


def stamp(df: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Add the load time as ``etl_loaded_at``."""
    return df.withColumn("etl_loaded_at", F.lit(loaded_at).cast("timestamp_ntz"))


def check_tables(tables: dict[str, DataFrame], landing: dict[str, DataFrame]) -> dict[str, DataFrame | chk.Part]:
    """What the declared checks refer to: the written tables, the parts of the staged objects and two landing tables."""
    views = dict(tables)
    views["landing_contract_headers"] = landing["contract_headers"]
    views["landing_claims"] = landing["claims"]
    for t in ["HEALTH", "VEHICLE", "SOCIAL", "MEDICAL", "TRAVEL", "MOTO", "HOUSE"]:
        views[f"stg_objects_{t.lower()}"] = chk.Part("stg_objects", (F.col("source_type") == "online") & (F.col("insurance_type") == t))
    views["stg_objects_offline"] = chk.Part("stg_objects", F.col("source_type") == "offline")
    return views


def full_refresh(spark: SparkSession, landing: dict[str, DataFrame], root: str,
                 as_of: dt.date = dims.DEFAULT_AS_OF, loaded_at: dt.datetime | None = None,
                 run_data_checks: bool = True) -> DataFrame:
    """Rebuild every table under ``root``; returns ``(table_name, row_count)``."""
    loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    wh = Warehouse(spark, root)
    stg_c, stg_cl, stg_o = in_parallel(
        lambda: wh.write("stg_contracts", staging.stg_contracts(landing["contract_headers"])),
        lambda: wh.write("stg_claims", staging.stg_claims(landing["claims"])),
        lambda: wh.write("stg_objects", staging.stg_objects(
            landing["person_objects"], landing["plain_objects"], landing["offline_objects"])),
    )
    d = wh.write("dedup_objects", dd.dedup_objects(stg_o))
    customers, insured, products, channels, dates, fct = in_parallel(
        lambda: wh.write("dim_customer", dims.dim_customer(stg_c, as_of)),
        lambda: wh.write("dim_insured_person", dims.dim_insured_person(d, as_of)),
        lambda: wh.write("dim_product", dims.dim_product(d)),
        lambda: wh.write("dim_sales_channel", dims.dim_sales_channel(stg_c)),
        lambda: wh.write("dim_date", dims.dim_date(spark)),
        lambda: wh.write("fct_contracts", stamp(facts.fct_contracts(d, stg_c), loaded_at)),
    )
    fcl, _ = in_parallel(
        lambda: wh.write("fct_claims", stamp(facts.fct_claims(stg_cl, fct), loaded_at)),
        lambda: wh.write("dm_contract_summary", stamp(marts.dm_contract_summary(
            fct, customers, insured, products, channels, dates), loaded_at)),
    )
    wh.write("dm_profiling_analysis", stamp(marts.dm_profiling_analysis(fcl, insured, products, dates), loaded_at))
    tables = wh.tables()
    if run_data_checks:
        wh.write("run_checks", chk.run_checks(spark, check_tables(tables, landing), chk.warehouse_suite()))
    return row_counts(tables)


def refresh_from_log(spark: SparkSession, landing: dict[str, DataFrame], events: DataFrame, root: str,
                     loaded_at: dt.datetime | None = None) -> DataFrame:
    """Apply a change log to the online landing tables and rebuild the warehouse on the result; returns the contract fact.

    Messages that cannot be applied are stored as ``rejected_<table>`` beside the synced tables.
    """
    loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    wh = Warehouse(spark, root)
    synced = dict(landing)
    for family in SYNCED:
        if not (wh.finished(family) and wh.finished(f"rejected_{family}")):
            changes, rejected = sync.read_changes(spark, events, family)
            wh.write(f"rejected_{family}", rejected)
            wh.write(family, apply_changes(landing[family], changes, LANDINGS[family], loaded_at=loaded_at))
        synced[family] = wh.read(family)
    full_refresh(spark, synced, root, loaded_at=loaded_at)
    return wh.read("fct_contracts").select(*facts.FCT_CONTRACTS_COLUMNS)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count)``, counted in one job when the result is read."""
    counts = [tables[name].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name in TABLE_ORDER]
    return reduce(DataFrame.unionByName, counts)


def high_water(df: DataFrame, column: str) -> dt.datetime:
    """Greatest value of ``column``, or 1970-01-01 for an empty table."""
    value = df.agg(F.max(column)).first()[0]
    return value if value is not None else EPOCH


def merge_by_key(target: DataFrame, delta: DataFrame, keys: list[str]) -> DataFrame:
    """Replace whole target rows by key with the delta's rows (NULLs included)."""
    return target.join(delta.select(*keys).distinct(), keys, "left_anti").unionByName(delta)


def incremental_refresh(spark: SparkSession, landing: dict[str, DataFrame], previous_root: str, root: str,
                        as_of: dt.date = dims.DEFAULT_AS_OF, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Refresh from rows modified after each table's high-water mark.

    Returns one row per table with its mode, high-water mark, rows taken in
    and resulting row count. Known limits of the high-water rule (late or equal
    timestamps, deletes, header-only changes) do not apply to the contract fact
    of :mod:`covewise.plans.contract_fact`.
    """
    loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    prev = Warehouse(spark, previous_root)
    wh = Warehouse(spark, root)
    report = []
    # staging and de-duplication are views here; the de-duplicated objects are
    # kept once in executor memory (spilling to disk) for the three readers
    stg_c = staging.stg_contracts(landing["contract_headers"])
    stg_cl = staging.stg_claims(landing["claims"])
    stg_o = staging.stg_objects(landing["person_objects"], landing["plain_objects"], landing["offline_objects"])
    d = dd.dedup_objects(stg_o).persist(StorageLevel.MEMORY_AND_DISK)
    for t in ["stg_contracts", "stg_claims", "stg_objects", "dedup_objects"]:
        report.append((t, "view", None))

    def incremental(table: str, build) -> DataFrame:
        old = prev.read(table)
        hw = high_water(old, HIGH_WATER_COLUMN[table])
        delta = build(hw)
        new = wh.write(table, merge_by_key(old.select(*delta.columns), delta, MERGE_KEYS[table]))
        report.append((table, "incremental", hw))
        return new

    def since(df: DataFrame, hw, col="modified_at") -> DataFrame:
        return df.where(F.col(col) > F.lit(hw))

    dates = prev.read("dim_date")
    customers, insured, products, channels, fct = in_parallel(
        lambda: incremental("dim_customer", lambda hw: dims.dim_customer(since(stg_c, hw), as_of)),
        lambda: incremental("dim_insured_person", lambda hw: dims.dim_insured_person(since(d, hw), as_of)),
        lambda: wh.write("dim_product", dims.dim_product(d)),
        lambda: wh.write("dim_sales_channel", dims.dim_sales_channel(stg_c)),
        lambda: incremental("fct_contracts", lambda hw: stamp(facts.fct_contracts(since(d, hw), stg_c), loaded_at)),
    )
    report += [("dim_product", "full", None), ("dim_sales_channel", "full", None), ("dim_date", "unchanged", None)]
    fcl, _ = in_parallel(
        lambda: incremental("fct_claims", lambda hw: stamp(facts.fct_claims(since(stg_cl, hw), fct), loaded_at)),
        lambda: incremental("dm_contract_summary", lambda hw: stamp(marts.dm_contract_summary(
            since(fct, hw), customers, insured, products, channels, dates), loaded_at)),
    )
    incremental("dm_profiling_analysis", lambda hw: stamp(marts.dm_profiling_analysis(
        since(fcl, hw), insured, products, dates), loaded_at))
    d.unpersist()
    order = {t: i for i, t in enumerate(TABLE_ORDER)}
    report.sort(key=lambda r: order[r[0]])
    written = {t: wh.read(t) for t, mode, _ in report if mode in ("incremental", "full")}
    written["dim_date"] = dates
    names = list(written)
    counts = dict(zip(names, in_parallel(*[(lambda n=n: written[n].count()) for n in names])))
    rows = [(t, mode, hw, counts.get(t)) for t, mode, hw in report]
    return spark.createDataFrame(rows, "table_name string, mode string, high_water timestamp_ntz, row_count long")
