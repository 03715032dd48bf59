"""From the change log to the contract fact, in one run that may be stopped."""

import tempfile

import pytest

from covewise import jobs
from covewise.operators import dedup, facts, staging
from covewise.plans import sync
from covewise.plans import warehouse as wh
from covewise.sources.tables import Tables
from tests.compare import rows_of


class Stopped(Exception):
    pass


def test_stopped_run_ends_with_the_same_fact(spark, base_dir, monkeypatch):
    landing, events = jobs.landing_tables(spark, base_dir), Tables(spark, base_dir).change_events
    root = tempfile.mkdtemp(prefix="warehouse-", dir="/tmp")
    write = wh.Warehouse.write
    for last in ("person_objects", "dedup_objects"):
        def stop(self, table, df, last=last):
            if table == last:
                # what a stopped run may leave: an attempt without Spark's mark
                landing["claims"].limit(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{self.path(table)}/stopped")
                raise Stopped
            return write(self, table, df)

        monkeypatch.setattr(wh.Warehouse, "write", stop)
        with pytest.raises(Stopped):
            wh.refresh_from_log(spark, landing, events, root)
    monkeypatch.setattr(wh.Warehouse, "write", write)
    got = wh.refresh_from_log(spark, landing, events, root)

    tables = {f: sync.apply_family(spark, events, landing[f], f) for f in ("contract_headers", "person_objects", "plain_objects")}
    objects = staging.stg_objects(tables["person_objects"], tables["plain_objects"], landing["offline_objects"])
    want = facts.fct_contracts(dedup.dedup_objects(objects), staging.stg_contracts(tables["contract_headers"]))
    cols = facts.FCT_CONTRACTS_COLUMNS
    assert rows_of([r.asDict() for r in got.select(*cols).collect()], cols) == rows_of([r.asDict() for r in want.select(*cols).collect()], cols)
    warehouse = wh.Warehouse(spark, root)
    assert warehouse.read("run_checks").count() > 90 and warehouse.read("rejected_contract_headers").count() > 0
