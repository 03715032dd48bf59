import tempfile

from covewise.plans import maintenance
from covewise.sources.store import VersionedTable


def test_upsert_composite_keeps_old_values_and_never_matches_null_keys(spark):
    state = spark.createDataFrame([("C1", "O1", "a", 1), ("C1", None, "b", 2)], "k1 string, k2 string, v string, n int")
    rows = spark.createDataFrame([("C1", "O1", None, 5), ("C1", None, "c", None), ("C2", "O9", "d", 7)],
                                 "k1 string, k2 string, v string, n int")
    got = sorted((repr(r.k1), repr(r.k2), repr(r.v), repr(r.n), r.etl_loaded_at is not None)
                 for r in maintenance.upsert_composite(state, rows, ["k1", "k2"]).collect())
    want = [("C1", "O1", "a", 5, True), ("C1", None, "b", 2, False), ("C1", None, "c", None, True), ("C2", "O9", "d", 7, True)]
    assert got == sorted((repr(a), repr(b), repr(c), repr(d), e) for a, b, c, d, e in want)


def test_clear_table_commits_an_empty_version(spark):
    root = tempfile.mkdtemp(prefix="tbl-", dir="/tmp")
    t = VersionedTable(spark, root, "things")
    t.write(spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "id int, s string"), 0)
    out = maintenance.clear_table(spark, t).collect()[0]
    assert (out.table_name, out.rows_removed) == ("things", 3)
    latest = t.read_latest()
    assert latest.count() == 0 and latest.columns == ["id", "s"]
    assert t.read(0).count() == 3
