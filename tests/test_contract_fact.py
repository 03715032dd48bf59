"""Refreshing the contract fact by start month, against building it anew."""

import datetime as dt

from pyspark.sql import functions as F

from covewise import jobs
from covewise.operators import dedup, facts, staging
from covewise.plans.contract_fact import read_contract_fact, refresh_contract_fact
from covewise.session import new_run_dir
from tests.compare import spark_rows


def built_anew(landing):
    objects = staging.stg_objects(landing["person_objects"], landing["plain_objects"], landing["offline_objects"])
    return facts.fct_contracts(dedup.dedup_objects(objects), staging.stg_contracts(landing["contract_headers"]))


def months(spark, root):
    return {r.start_month: r.folder for r in spark.read.parquet(f"{root}/months").collect()}


def test_refresh_touches_changed_months_only_and_equals_a_rebuild(spark, base_dir):
    landing = jobs.landing_tables(spark, base_dir)
    people, headers = landing["person_objects"], landing["contract_headers"]
    first = new_run_dir(spark, "fact")
    columns = facts.FCT_CONTRACTS_COLUMNS
    assert spark_rows(refresh_contract_fact(spark, landing, first), columns) == spark_rows(built_anew(landing), columns)

    starts = F.date_format("contractObjectStartDate", "yyyyMM")
    gone, moved = [r.contractObjectId for r in people.where(starts == "202303").orderBy("contractObjectId").limit(2).collect()]
    start = F.when(F.col("contractObjectId") == moved, F.lit(dt.datetime(2031, 5, 1)).cast("timestamp_ntz"))
    one = people.where((starts == "202308") & F.col("contractId").startswith("C")).orderBy("contractId").first().contractId
    now = dict(
        landing,
        # one object deleted, one moved to a month without any other, one header changed; no time of change tells
        person_objects=people.where(F.col("contractObjectId") != gone).withColumn(
            "contractObjectStartDate", F.coalesce(start, "contractObjectStartDate")),
        contract_headers=headers.withColumn("companySaleName", F.when(F.col("contractId") == one, "Moved").otherwise(
            F.col("companySaleName"))),
    )
    second = new_run_dir(spark, "fact")
    assert spark_rows(refresh_contract_fact(spark, now, second, first), columns) == spark_rows(built_anew(now), columns)
    before, after = months(spark, first), months(spark, second)
    rewritten = {m for m in after if after[m] != before.get(m)}
    assert {202303, 202308, 203105} <= rewritten and len(rewritten) < len(after) / 2

    # back to the first state: the month that only the moved object had is gone again
    third = new_run_dir(spark, "fact")
    refresh_contract_fact(spark, landing, third, second)
    assert 203105 not in months(spark, third)
    assert spark_rows(read_contract_fact(spark, third), columns) == spark_rows(built_anew(landing), columns)


def test_refresh_without_changes_or_rows(spark, base_dir):
    landing = {name: df.limit(0) for name, df in jobs.landing_tables(spark, base_dir).items()}
    first, second = new_run_dir(spark, "fact"), new_run_dir(spark, "fact")
    assert refresh_contract_fact(spark, landing, first).count() == 0
    assert refresh_contract_fact(spark, landing, second, first).count() == 0
