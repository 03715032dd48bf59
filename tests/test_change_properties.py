import json
import random

from covewise.operators import changes as ch
from covewise.plans import sync
from covewise.sources import tables as tb
from tests import change_model as model
from tests.compare import rows_of

TOPIC = ch.TOPIC_PREFIX + "insuranceClaim"


def _random_log(seed: int, n: int = 120):
    """A made-up claim log: random ops over a few ids, with explicit nulls,
    unknown ops, bare rows and exact repeats of earlier messages."""
    rng = random.Random(seed)
    log = []
    for offset in range(n):
        cid = f"K{rng.randint(0, 5)}"
        op = rng.choice(["c", "c", "r", "u", "u", "u", "d", "t"])
        img = {"id": cid}
        for f in ("note", "tpaId", "diagnostic"):
            roll = rng.random()
            if roll < 0.4:
                img[f] = f"{f}-{offset}"
            elif roll < 0.55:
                img[f] = None
        if op in ("c", "r") and rng.random() < 0.85:
            img.update(contractId="C1", contractObjectId="O1", claimType=1, status=rng.randint(0, 3),
                       createdAt=1704067200000 + offset, modifiedAt=1704067200000000 + offset)
        if op == "d":
            value = json.dumps({"payload": {"op": "d", "before": {"id": cid}, "after": None}})
        elif rng.random() < 0.1:
            value = json.dumps(img)  # bare row, read as a snapshot
        else:
            value = json.dumps({"payload": {"op": op, "before": None, "after": img}})
        log.append((offset, value))
    repeats = [log[rng.randrange(len(log))] for _ in range(10)]
    return log, repeats


def test_apply_matches_model_on_random_logs(spark):
    landing = ch.LANDINGS["claims"]
    cols = [landing.key] + landing.fields
    kinds = {f: landing.schema[f].dataType.simpleString() for f in landing.fields}
    for seed in range(4):
        log, repeats = _random_log(seed)
        rows = [(TOPIC, 0, o, None, None, v) for o, v in log + repeats]
        events = spark.createDataFrame(rows, tb.CHANGE_EVENTS)
        got = sync.apply_family(spark, events, spark.createDataFrame([], tb.CLAIMS), "claims")
        want = model.apply_log({}, log, landing.key, kinds, landing.required, defaults=landing.defaults)
        want_rows = rows_of([dict(v, **{landing.key: k}) for k, v in want.items()], cols)
        assert rows_of([r.asDict() for r in got.select(*cols).collect()], cols) == want_rows, seed
