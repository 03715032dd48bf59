import pytest

from covewise import jobs
from covewise.operators import checks, monitoring
from tests.compare import assert_same

CASES = [
    ("check_unique", jobs.check_unique, checks.CHECK_UNIQUE_SQL),
    ("check_not_null", jobs.check_not_null, checks.CHECK_NOT_NULL_SQL),
    ("check_accepted", jobs.check_accepted, checks.CHECK_ACCEPTED_SQL),
    ("check_references", jobs.check_references, checks.CHECK_REFERENCES_SQL),
    ("consumer_lag", jobs.consumer_lag, monitoring.CONSUMER_LAG_SQL),
    ("ingest_rate", jobs.ingest_rate, monitoring.INGEST_RATE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, base_dir, duck, name, job, sql):
    assert_same(job(spark, base_dir), duck, sql)


def test_stream_counts_equal_batch_counts(spark, base_dir):
    from covewise.sources.tables import read_table
    from covewise.streaming.counts import batch_hourly_counts
    from tests.compare import spark_rows

    got = spark_rows(jobs.stream_change_counts(spark, base_dir), ["topic", "window_start", "messages"])
    want = spark_rows(batch_hourly_counts(read_table(spark, base_dir, "change_events")), ["topic", "window_start", "messages"])
    assert got == want


def test_full_refresh_counts_and_checks(spark, base_dir):
    counts = {r.table_name: r.row_count for r in jobs.warehouse_full_refresh(spark, base_dir).collect()}
    assert counts["dm_contract_summary"] == counts["fct_contracts"]
    assert counts["dm_profiling_analysis"] == counts["fct_claims"]
    assert counts["dim_date"] == 4018
    assert counts["stg_objects"] >= counts["dedup_objects"]


def test_run_checks_finds_planted_duplicate(spark):
    from covewise.operators.checks import Suite, run_checks

    # made-up rows for the test: key 'a' repeats, one name is missing
    df = spark.createDataFrame([("a", "x"), ("a", None), ("b", "y")], "k string, n string")
    suite = Suite().unique_not_null("t", "k").not_null("t", "n").accepted("t", "n", ["x"])
    res = {r.check_name: (r.failures, r.status) for r in run_checks(spark, {"t": df}, suite).collect()}
    assert res == {"unique_t_k": (1, "fail"), "not_null_t_k": (0, "pass"),
                   "not_null_t_n": (1, "fail"), "accepted_t_n": (1, "fail")}


def test_parts_of_a_table_are_checked_in_two_readings(spark, tmp_path):
    from pyspark.sql import functions as F

    from covewise.operators.checks import Part, Suite, run_checks

    # made-up rows for the test: 'a' repeats in part x only, nulls are no repeats, 'n' lies in no part, part z is empty
    rows = [("x", "a"), ("x", "a"), ("x", None), ("y", "a"), ("y", None), ("y", None), (None, "n"), (None, "n")]
    spark.createDataFrame(rows, "p string, k string").write.parquet(f"{tmp_path}/t")
    tables = {"t": spark.read.parquet(f"{tmp_path}/t")} | {f"t_{p}": Part("t", F.col("p") == p) for p in "xyz"}
    suite = Suite()
    for p in "xyz":
        suite.unique_not_null(f"t_{p}", "k").accepted(f"t_{p}", "k", ["b"])
    checked = run_checks(spark, tables, suite)
    assert {r.check_name: r.failures for r in checked.collect()} == {
        "unique_t_x_k": 1, "not_null_t_x_k": 1, "accepted_t_x_k": 2, "unique_t_y_k": 0, "not_null_t_y_k": 2, "accepted_t_y_k": 1,
        "unique_t_z_k": 0, "not_null_t_z_k": 0, "accepted_t_z_k": 0}
    assert checked._jdf.queryExecution().optimizedPlan().toString().count("parquet") == 2


def test_refresh_counts_rows_only_when_they_are_read(spark, base_dir):
    from covewise.plans.warehouse import TABLE_ORDER, row_counts

    claims = spark.read.parquet(f"{base_dir}/claims.parquet")
    counts = row_counts({name: claims.where("id is null") if name == "dim_date" else claims for name in TABLE_ORDER})
    assert counts._jdf.queryExecution().optimizedPlan().toString().count("parquet") == len(TABLE_ORDER)  # not counted yet
    assert [(r.table_name, r.row_count) for r in counts.collect()] == [(n, 0 if n == "dim_date" else claims.count()) for n in TABLE_ORDER]
