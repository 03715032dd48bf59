"""Passage removal against a brute-force version on small made-up texts."""

import random
import re

from covewise.llm.repeats import remove_repeated_passages


def brute_force(rows, width):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    first = {}
    for i, w in sorted(words.items()):
        for k in range(len(w) - width + 1):
            first.setdefault(tuple(w[k : k + width]), i)
    out = {}
    for i, w in words.items():
        gone = set()
        for k in range(len(w) - width + 1):
            if first[tuple(w[k : k + width])] < i:
                gone.update(range(k, k + width))
        out[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    return out


def test_matches_brute_force(spark):
    rng = random.Random(3)
    passages = [[rng.choice(["a", "bb", "ç", "d-d", "é."]) for _ in range(rng.randint(3, 30))] for _ in range(12)]
    rows = [(i, rng.choice([" ", "\n", "\t  "]).join(w for _ in range(rng.randint(0, 4)) for w in rng.choice(passages))) for i in range(150)]
    rows += [(500, None), (501, ""), (502, " \n "), (503, rows[0][1]), (504, " lead" + "\x0bx" * 40 + " "), (505, "x " * 50)]
    df = spark.createDataFrame([(i, t, "other") for i, t in rows], "doc_id long, text string, unit string")
    got = remove_repeated_passages(df.repartition(5), width=5, unit_bytes=2000, slice_windows=100)
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in got.collect()} == brute_force(rows, 5)


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_rows_sharing_an_id_keep_their_words(spark):
    df = spark.createDataFrame([(1, "a b c d e f")] * 3 + [(None, "a b c d e f")], "doc_id long, text string")
    assert sorted(r.n_removed for r in remove_repeated_passages(df, width=3).collect()) == [0, 0, 0, 6]
