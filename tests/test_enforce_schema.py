import decimal
import json

from pyspark.sql import functions as F

from covewise.operators import changes as ch
from covewise.plans import sync
from covewise.sources import tables as tb

TOPIC = ch.TOPIC_PREFIX + "insuranceContract"
FULL = {"contractId": "C1", "customerType": 1, "name": "An", "contractType": 2, "companySaleName": "X",
        "contractObjectType": 3, "source": 1}


def _msg(op, image):
    key = "before" if op == "d" else "after"
    return json.dumps({"payload": {"op": op, key: image}})


def test_refusal_reasons_follow_rule_order(spark):
    # made-up contract messages, one per rule
    msgs = [
        _msg("c", FULL),
        _msg("c", {k: v for k, v in FULL.items() if k != "customerType"}),
        _msg("r", dict(FULL, name="n" * 257)),
        _msg("u", {"contractId": "C1", "gender": "abc"}),
        _msg("u", {"contractId": "C1", "dob": "31/02/2024"}),
        _msg("d", {"contractId": "C1"}),
        _msg("c", dict(FULL, name="n" * 256, dob="no date")),
        _msg("c", dict(FULL, contractId="C" * 256, amount="much")),
        _msg("c", dict(FULL, contractId="C" * 255, amount="much", gender=1.5)),
        _msg("c", dict(FULL, contractId="C" * 256, source="x")),
        _msg("u", {"contractId": "C" * 256, "name": "n" * 300}),
    ]
    rows = [(TOPIC, 0, i, None, None, m) for i, m in enumerate(msgs)]
    parsed = sync.parse_log(spark, spark.createDataFrame(rows, tb.CHANGE_EVENTS))
    landing = ch.LANDINGS["contract_headers"]
    checked = ch.refusal_reasons(ch.typed_changes(parsed, landing), landing, {"contractId": 255, "name": 256})
    got = {r.offset: r.reason for r in checked.select("offset", "reason").collect()}
    assert got == {0: None, 1: "customerType", 2: "name", 3: "gender", 4: None, 5: None,
                   6: None, 7: "contractId", 8: "gender", 9: "source", 10: None}


def test_sync_refuses_inserts_without_required_values(spark):
    msgs = [_msg("c", {k: v for k, v in FULL.items() if k != "source"}), _msg("c", dict(FULL, contractId="C2"))]
    rows = [(TOPIC, 0, i, None, None, m) for i, m in enumerate(msgs)]
    empty = spark.createDataFrame([], tb.CONTRACT_HEADERS)
    out = sync.apply_family(spark, spark.createDataFrame(rows, tb.CHANGE_EVENTS), empty, "contract_headers")
    assert [r.contractId for r in out.select("contractId").orderBy(F.col("contractId")).collect()] == ["C2"]


def test_created_rows_get_defaults(spark):
    # made-up messages: a created row, one that is patched, and a stored one without commission
    msgs = [_msg("c", FULL), _msg("c", dict(FULL, contractId="C2")), _msg("u", {"contractId": "C2", "commission": 5.5}), _msg("r", dict(FULL, contractId="C3"))]
    rows = [(TOPIC, 0, i, None, None, m) for i, m in enumerate(msgs)]
    stored = spark.createDataFrame([{"contractId": "C3", "name": "An"}], tb.CONTRACT_HEADERS)
    out = sync.apply_family(spark, spark.createDataFrame(rows, tb.CHANGE_EVENTS), stored, "contract_headers")
    assert {r.contractId: r.commission for r in out.collect()} == {"C1": 0, "C2": decimal.Decimal("5.50"), "C3": None}
