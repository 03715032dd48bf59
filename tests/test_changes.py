import pyarrow.parquet as pq

from covewise import jobs
from covewise.operators import changes as ch
from covewise.plans import sync
from covewise.sources import tables as tb
from tests import change_model as model
from tests.compare import rows_of


def _schema_kinds(landing):
    return {f: landing.schema[f].dataType.simpleString() for f in landing.fields}


def _brute_force(base_dir, family, topic_filter, object_table=None):
    landing = ch.LANDINGS[family]
    state_tbl = pq.read_table(f"{base_dir}/{family}.parquet").to_pylist()
    if object_table:
        state_tbl = [r for r in state_tbl if r["objectTable"] == object_table]
    state = {r[landing.key]: {f: r[f] for f in landing.fields} for r in state_tbl}
    ev = pq.read_table(f"{base_dir}/change_events.parquet").to_pylist()
    seen = set()
    log = []
    for e in sorted(ev, key=lambda e: (e["offset"], e["partition"])):
        if e["topic"] != topic_filter or (e["partition"], e["offset"]) in seen:
            continue
        seen.add((e["partition"], e["offset"]))
        log.append((e["offset"], e["value"]))
    excluded = dict(landing.excluded).get(object_table, ())
    model.apply_log(state, log, landing.key, _schema_kinds(landing), landing.required, excluded, landing.defaults)
    return state


def test_claim_sync_matches_one_event_at_a_time_model(spark, base_dir):
    got_df = jobs.claim_landing_sync(spark, base_dir)
    landing = ch.LANDINGS["claims"]
    cols = [landing.key] + landing.fields
    want = _brute_force(base_dir, "claims", ch.TOPIC_PREFIX + "insuranceClaim")
    want_rows = rows_of([dict(v, **{landing.key: k}) for k, v in want.items()], cols)
    got_rows = rows_of([r.asDict() for r in got_df.select(*cols).collect()], cols)
    assert got_rows == want_rows


def test_contract_sync_matches_model(spark, base_dir):
    landing = ch.LANDINGS["contract_headers"]
    t = tb.Tables(spark, base_dir)
    from covewise.plans import sync

    got_df = sync.apply_family(spark, t.change_events, t.contract_headers, "contract_headers")
    cols = [landing.key] + landing.fields
    want = _brute_force(base_dir, "contract_headers", ch.TOPIC_PREFIX + "insuranceContract")
    want_rows = rows_of([dict(v, **{landing.key: k}) for k, v in want.items()], cols)
    got_rows = rows_of([r.asDict() for r in got_df.select(*cols).collect()], cols)
    assert got_rows == want_rows


def test_plain_objects_house_matches_model(spark, base_dir):
    landing = ch.LANDINGS["plain_objects"]
    got_df = jobs.plain_object_landing_sync(spark, base_dir).where("objectTable = 'HOUSE'")
    cols = [landing.key] + landing.fields
    want = _brute_force(base_dir, "plain_objects", ch.TOPIC_PREFIX + "insuranceContractObjectHouse", "HOUSE")
    want_rows = rows_of([dict(v, **{landing.key: k}) for k, v in want.items()], cols)
    got_rows = rows_of([r.asDict() for r in got_df.select(*cols).collect()], cols)
    assert got_rows == want_rows


def _events(spark, msgs):
    rows = [("source.source.insuranceClaim", 0, i, None, None, v) for i, v in enumerate(msgs)]
    return spark.createDataFrame(rows, schema=tb.CHANGE_EVENTS)


def _claim(op, image=None, before=None):
    import json

    return json.dumps({"payload": {"op": op, "after": image, "before": before}})


BASE = {"contractId": "C1", "contractObjectId": "O1", "claimType": 1, "status": 0,
        "createdAt": 1704067200000, "modifiedAt": 1704067200000}


def _apply(spark, msgs):
    from covewise.plans import sync

    empty = spark.createDataFrame([], tb.CLAIMS)
    return {r.id: r for r in sync.apply_family(spark, _events(spark, msgs), empty, "claims").collect()}


def test_patch_keeps_fields_and_ignores_explicit_null(spark):
    got = _apply(spark, [_claim("c", dict(BASE, id="K", note="a", tpaId="b")),
                         _claim("u", {"id": "K", "note": None, "tpaId": "z"})])
    assert got["K"].note == "a" and got["K"].tpaId == "z"


def test_update_alone_or_after_delete_creates_nothing(spark):
    got = _apply(spark, [_claim("u", {"id": "A", "note": "x"}),
                         _claim("c", dict(BASE, id="B")), _claim("d", before={"id": "B"}),
                         _claim("u", {"id": "B", "note": "y"})])
    assert got == {}


def test_recreate_after_delete_starts_fresh(spark):
    got = _apply(spark, [_claim("c", dict(BASE, id="K", note="a", tpaId="t")),
                         _claim("d", before={"id": "K"}),
                         _claim("c", dict(BASE, id="K", tpaId="u"))])
    assert got["K"].note is None and got["K"].tpaId == "u"


def test_insert_missing_required_is_refused(spark):
    img = dict(BASE, id="K")
    del img["status"]
    assert _apply(spark, [_claim("c", img)]) == {}


def test_time_decoding_cases(spark):
    from pyspark.sql import functions as F

    from covewise.functions.times import decode_date, decode_timestamp

    vals = ["19723", "1704067200", "1704067200000", "1704067200000000", "100000", '"2024-1-5"',
            '"20240105"', '"05/01/2024"', '"soon"', '"05/01/24"']
    df = spark.createDataFrame([(v,) for v in vals], "j string").select(F.parse_json("j").alias("v"))
    got = df.select(decode_timestamp(F.col("v")).alias("t"), decode_date(F.col("v")).alias("d")).collect()
    ts = [str(r.t) for r in got[:5]]
    assert ts[:4] == ["2024-01-01 00:00:00"] * 4
    assert ts[4] == "1970-01-02 03:46:40" and str(got[4].d) == "2243-10-17"
    assert [str(r.d) for r in got[5:]] == ["2024-01-05", "2024-01-05", "2024-01-05", "None", "None"]


def test_dead_letters_parse_each_message_once(spark, base_dir):
    events = tb.Tables(spark, base_dir).change_events
    dead = ch.dead_letters(sync.parse_log(spark, events))
    plan = dead._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().count("parse_json") + plan.lower().count("parsejson") == 1
