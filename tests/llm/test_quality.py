"""Quality rules and classifier on made-up texts."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from covewise.llm.factorisation import FactorisationMachine, Rows, fit_on_sample, score_documents
from covewise.llm.likelihood import apply_quality_rules, keep_good_documents, quality_rules
from covewise.llm.structure import describe
from covewise.llm.words import batch_words

SYLLABLES = ["ra", "len", "to", "mis", "ké", "vor", "an", "the"]


def prose(rng, n):
    return " ".join("".join(rng.choice(SYLLABLES) for _ in range(rng.randint(1, 3))) for _ in range(n)) + "."


def junk(rng, n):
    return " ".join("".join(rng.choice("XQZ#|") for _ in range(5)) for _ in range(n))


def plain_counts(text):
    words = re.findall("[^\\x20\\x09-\\x0D]+", text)
    runs = Counter(zip(words, words[1:], words[2:], strict=False))
    covered = {k + j for k in range(len(words) - 2) if runs[tuple(words[k : k + 3])] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if re.search("[^\\x20\\x09-\\x0D]", x)]
    return [len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)]


def test_structure_counts_match_plain_python():
    rng = random.Random(8)
    texts = ["", " ", "\n\n", "a\na\n a\n", "é é é é é"] + ["".join(rng.choice(["a", "b ", "é", " ", "\n", "#", "a b\n", "ab "]) for _ in range(rng.randint(0, 80))) for _ in range(500)]
    for first, last, w in batch_words(pa.array(texts), slice_bytes=300):
        c = describe(w)
        got = np.stack([c[k] for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")], axis=1).tolist()
        assert got == [plain_counts(t) for t in texts[first:last]]


def test_rules_keep_prose_and_drop_junk(spark):
    rng = random.Random(1)
    rows = [(i, prose(rng, 300), 1.5) for i in range(60)] + [(100 + i, junk(rng, 200), 2.5) for i in range(12)]
    rows += [(200, None, 0.0), (201, "", 0.0), (202, "too short", 0.0), (203, "over and over " * 50, 0.0), (204, prose(rng, 40000), None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, score double").repartition(3)
    assert {r.doc_id for r in apply_quality_rules(df).where("kept").collect()} == {*range(60), 204}
    kept = keep_good_documents(df)
    assert kept.columns == df.columns and sorted(r.doc_id for r in kept.collect()) == [*range(60), 204]
    assert apply_quality_rules(df.limit(0)).count() == 0


def test_rules_keep_clean_text_without_spaces(spark):
    rng = random.Random(3)
    line = lambda first, n: "".join(chr(first + rng.randrange(40)) for _ in range(n)) + "。"
    rows = [(i, prose(rng, 300)) for i in range(60)] + [(100 + i, junk(rng, 200)) for i in range(12)]
    rows += [(200 + i, "\n".join(line(0x4E00, 30) for _ in range(60))) for i in range(3)]  # made-up Chinese in many lines
    rows += [(210, line(0x4E00, 400)), (211, line(0x0E01, 400)), (212, line(0x20000, 400))]  # and in one, Thai and rare characters too
    rows += [(300, line(0x4E00, 60)), (301, line(0x4E00, 9) * 60)]  # too short, repeated
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert {r.doc_id for r in keep_good_documents(df).collect()} == {*range(60), 200, 201, 202, 210, 211, 212}


def test_reported_rules_judge_by_white_space_words(spark, tmp_path):
    rng = random.Random(9)
    made = ["a " + "".join(chr(0x4E00 + rng.randrange(40)) for _ in range(300)), prose(rng, 49), prose(rng, 50), prose(rng, 49) + " 中" * 30,
            "one two three " * 20 + prose(rng, 40), "one two three " * 20 + prose(rng, 70), "", None, "a\x0bb\x1cc\u00a0d " * 30]
    rows = list(enumerate(made + [prose(rng, 200) for _ in range(30)] + [made[2]]))
    spark.createDataFrame([(t, i, "x") for i, t in rows], "text string, doc_id long, kept string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in quality_rules(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        text = re.sub("[\\x20\\x09-\\x0D]", lambda m: m[0] if m[0] == "\n" else " ", text or "")
        want = plain_counts(text)
        r = got[i]
        assert [r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words] == want
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0]) and not (r.base_failed and r.kept)


def test_pairs_sum_in_linear_time():
    rng = np.random.default_rng(0)
    size = (1 << 15) + 9
    machine = FactorisationMachine(rng.normal(size=size), rng.normal(size=(3, size)))
    at, x = rng.choice(size, 20, replace=False), rng.normal(size=20)
    want = machine.weight[at] @ x + sum((machine.vectors[:, at[i]] @ machine.vectors[:, at[j]]) * x[i] * x[j] for i in range(20) for j in range(i))
    assert np.isclose(machine.margins(Rows(1, np.zeros(20, int), at, x))[0], want)


def test_classifier_on_held_out_documents(spark):
    rng = random.Random(4)
    made = [(i, prose(rng, 80) if i % 3 else junk(rng, 60), 500, int(i % 3 > 0)) for i in range(300)]
    docs = spark.createDataFrame([r[:3] for r in made] + [(900, None, None), (901, "", 0)], "doc_id long, text string, n_chars long")
    labels = spark.createDataFrame([(r[0], r[3], 1.0) for r in made if r[0] < 200] + [(5000, None, 1.0)], "doc_id long, quality int, score double")
    got = {r.doc_id: r.score for r in score_documents(docs, fit_on_sample(docs, labels)).collect()}
    assert len(got) == 302 and all(0 <= s <= 1 for s in got.values())
    assert np.mean([(got[r[0]] > 0.5) == r[3] for r in made[200:]]) > 0.97
    clashing = docs.selectExpr("*", "'x' as quality", "0.5 as score")  # columns named like those of labels and result
    assert {r.doc_id: r.score for r in score_documents(clashing, fit_on_sample(clashing, labels)).collect()}.keys() == got.keys()
    untrained = score_documents(docs, fit_on_sample(docs, labels.limit(0)))
    assert untrained.count() == 302
