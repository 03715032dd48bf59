import json

import pytest
from pyspark.sql import functions as F

from covewise import jobs
from covewise.operators import changes as ch
from covewise.operators import reports
from covewise.sources import tables as tb
from tests.compare import assert_same

CASES = [
    ("product_loss_ratio", jobs.product_loss_ratio, reports.PRODUCT_LOSS_RATIO_SQL),
    ("sales_channel_performance", jobs.sales_channel_performance, reports.SALES_CHANNEL_PERFORMANCE_SQL),
    ("channel_overlap", jobs.channel_overlap, reports.CHANNEL_OVERLAP_SQL),
    ("customer_portfolio", jobs.customer_portfolio, reports.CUSTOMER_PORTFOLIO_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, base_dir, duck, name, job, sql):
    assert_same(job(spark, base_dir), duck, sql)


def test_sales_channels_add_up(spark, base_dir):
    totals = jobs.sales_channel_performance(spark, base_dir).agg(F.sum("contracts"), F.sum("objects")).first()
    assert tuple(totals) == (jobs.stg_contracts(spark, base_dir).count(), jobs.dedup_objects(spark, base_dir).count())


def test_refused_inserts_name_the_first_missing_column(spark, tmp_path):
    # made-up messages: complete, NULL name, unreadable type before a missing source, an update, a claim without status
    full = {"contractId": "C1", "customerType": 1, "name": "An", "contractType": 2, "companySaleName": "", "contractObjectType": 3, "source": 1}
    claim = {"id": "K1", "contractId": "C1", "contractObjectId": "O1", "claimType": 1, "createdAt": 1700000000000, "modifiedAt": 1700000000000}
    images = [("insuranceContract", "c", full), ("insuranceContract", "r", full | {"name": None}),
              ("insuranceContract", "c", full | {"contractType": "abc", "source": None}), ("insuranceContract", "u", {"contractId": "C1"}),
              ("insuranceClaim", "c", claim)]
    rows = [(ch.TOPIC_PREFIX + t, 0, k, None, None, json.dumps({"payload": {"op": op, "after": image}})) for k, (t, op, image) in enumerate(images)]
    spark.createDataFrame(rows, tb.CHANGE_EVENTS).write.parquet(f"{tmp_path}/change_events.parquet")
    got = {r.offset: (r.op, r.key_value, r.missing_column, r.message_value) for r in jobs.refused_inserts(spark, str(tmp_path)).collect()}
    assert got == {1: ("r", "C1", "name", rows[1][5]), 2: ("c", "C1", "contractType", rows[2][5]), 4: ("c", "K1", "status", rows[4][5])}
