import random

from covewise.operators.ordered import fill_down_up, first_n, positions


def _rows():
    rng = random.Random(7)
    rows = []
    for g in range(3):
        for i in range(rng.randint(1, 40)):
            rows.append((g, i * 3 + rng.randint(0, 2), rng.choice([None, None, None, "a", "b", "c"])))
    return rows


def test_chunked_fill_matches_a_plain_scan(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g int, o int, v string")
    got = {(r.g, r.o): r.f for r in fill_down_up(df, "g", "o", {"f": "v"}, chunk=4).collect()}
    for g in {r[0] for r in rows}:
        seq = sorted((o, v) for gg, o, v in rows if gg == g)
        for k, (o, v) in enumerate(seq):
            earlier = [x for _, x in seq[: k + 1] if x is not None]
            later = [x for _, x in seq[k:] if x is not None]
            want = v if v is not None else (earlier[-1] if earlier else (later[0] if later else None))
            assert got[(g, o)] == want


def test_chunked_positions_and_first_n(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g int, o int, v string")
    pos = {(r.g, r.o): r.position for r in positions(df, "g", "o", chunk=4).collect()}
    top = {(r.g, r.o): r.rank for r in first_n(df, ["g"], "o", 3, chunk=4).collect()}
    for g in {r[0] for r in rows}:
        order = sorted(o for gg, o, _ in rows if gg == g)
        assert [pos[(g, o)] for o in order] == list(range(1, len(order) + 1))
        assert {o: top[(g, o)] for o in order if (g, o) in top} == {o: i + 1 for i, o in enumerate(order[:3])}
