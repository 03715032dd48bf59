"""Versions of contract headers against a model that takes one message at a time."""

import json
import random

from covewise import jobs
from covewise.operators import changes as ch
from covewise.operators.history import row_versions
from covewise.plans import sync
from covewise.sources import tables as tb
from tests import change_model as model
from tests.compare import rows_of

TOPIC = ch.TOPIC_PREFIX + "insuranceContract"
LANDING = ch.LANDINGS["contract_headers"]
NEEDED = {"customerType": 1, "name": "An", "contractType": 2, "companySaleName": "X", "contractObjectType": 3, "source": 1}


def made_up_log(rng, n):
    """Made-up messages on a few contracts, one of them very frequent."""
    log = []
    for offset in sorted(rng.sample(range(3 * n), n)):
        op = rng.choice("ccruuuuddx")
        image = {"contractId": rng.choice(["G", "G", "G", "A", "B", "C", "D"])}
        image |= {f: rng.choice(["p", "q", None]) for f in ("phone", "email", "address") if rng.random() < 0.4}
        image |= {"commission": rng.choice([0, 5])} if rng.random() < 0.2 else {}
        image |= NEEDED if op in "cr" and rng.random() < 0.9 else {}
        log.append((offset, json.dumps({"payload": {"op": op, "before" if op == "d" else "after": image}})))
    return log


def versions_of(start, log, kinds):
    out, state, last = [], {}, {}
    for key, row in start.items():
        state[key] = dict(row)
        last[key] = [dict(row), None, None]
        out.append((key, last[key]))
    for offset, value in log:
        model.apply_log(state, [(offset, value)], LANDING.key, kinds, LANDING.required, defaults=LANDING.defaults)
        for key in set(state) | set(last):
            now, old = state.get(key), last.get(key)
            if old and now != old[0]:
                old[2] = offset
                del last[key]
            if now and key not in last:
                last[key] = [dict(now), offset, None]
                out.append((key, last[key]))
    count, rows = {}, []
    for key, (row, first, to) in out:
        count[key] = count.get(key, 0) + 1
        rows.append(row | {LANDING.key: key, "version": count[key], "from_offset": first, "to_offset": to})
    return rows


def test_versions_match_model_on_random_logs(spark):
    kinds = {f: LANDING.schema[f].dataType.simpleString() for f in LANDING.fields}
    cols = [LANDING.key, "version", "from_offset", "to_offset", *LANDING.fields]
    for seed, stretch in ((1, 7), (2, 50), (3, 10_000)):
        log = made_up_log(random.Random(seed), 200)
        start = {k: {f: None for f in LANDING.fields} | NEEDED | {"phone": "p"} for k in ("G", "A", "Z")}
        stored = spark.createDataFrame([row | {LANDING.key: k} for k, row in start.items()], tb.CONTRACT_HEADERS)
        events = spark.createDataFrame([(TOPIC, 0, o, None, None, v) for o, v in log + log[:9]], tb.CHANGE_EVENTS)
        typed = ch.typed_changes(sync.parse_log(spark, ch.distinct_messages(events)), LANDING, ("timestamp",))
        got = row_versions(stored, typed.checkpoint(), LANDING, stretch)
        assert rows_of([r.asDict() for r in got.select(*cols).collect()], cols) == rows_of(versions_of(start, log, kinds), cols), seed


def test_open_versions_are_the_synced_table(spark, base_dir):
    t = tb.Tables(spark, base_dir)
    cols = [LANDING.key, *LANDING.fields]
    history = jobs.contract_history(spark, base_dir).cache()
    want = sync.apply_family(spark, t.change_events, t.contract_headers, "contract_headers")
    got = history.where("to_offset is null")
    assert rows_of([r.asDict() for r in got.select(*cols).collect()], cols) == rows_of([r.asDict() for r in want.select(*cols).collect()], cols)
    assert history.where("version = 1").count() == history.select(LANDING.key).distinct().count() < history.count()


def test_stored_row_without_a_key_has_no_version_and_a_repeated_one_has_one(spark):
    # made-up rows for the test; the empty log has no message for them
    row = {f: None for f in LANDING.fields} | NEEDED
    stored = spark.createDataFrame([row | {LANDING.key: k} for k in ("A", "A", None)], tb.CONTRACT_HEADERS)
    typed = ch.typed_changes(sync.parse_log(spark, spark.createDataFrame([], tb.CHANGE_EVENTS)), LANDING, ("timestamp",))
    got = row_versions(stored, typed, LANDING).collect()
    assert [(r.contractId, r.version, r.from_offset, r.to_offset) for r in got] == [("A", 1, None, None)]


def test_records_with_few_messages_are_shuffled_once(spark, base_dir):
    history = jobs.contract_history(spark, base_dir)
    history.collect()
    executed = history._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert executed.count("Exchange hashpartitioning") == 1
