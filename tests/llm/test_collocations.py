"""Collocations against plain Python on made-up texts."""

import random
import re
from collections import Counter

from covewise.llm.collocations import collocation_report, find_collocations


def plain(rows, least=10, longest=3, percent=50, top=2000):
    counts, sums = {}, Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^\x20\x09]+", piece)
            sums[lang] += len(words)
            for k in range(1, longest + 1):
                for i in range(len(words) - k + 1):
                    counts.setdefault(lang, Counter())[tuple(words[i : i + k])] += 1
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = Counter()
        for p, a in candidates.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    inside[p[i : i + k]] = max(inside[p[i : i + k]], a)
        rank = []
        for p, a in candidates.items():
            if inside[p] and 100 * inside[p] >= percent * a:
                continue
            score, _, l, r = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            rank.append((-score, -a, " ".join(p).encode(), l, r))
        for n, (score, a, phrase, l, r) in enumerate(sorted(rank)[:top], 1):
            out.append((lang, n, phrase.decode(), -a, l, r, sums[lang], -score))
    return sorted(out)


def made_up(n, seed=3):
    rng = random.Random(seed)
    words = ["the", "New", "York", "york", "é", "É", "of", "a", "中", "b\x1c", "naïve", "x", "city", "hall", "Ω", "en", "fr"]
    marks = [" ", " ", " ", " ", "  ", "\t", ", ", ". ", "\n", ";", " \x0b "]
    rows = []
    for i in range(n):
        text = "".join(rng.choice(["new york city", "in spite of"] + words) + rng.choice(marks) for _ in range(rng.randint(0, 60)))
        rows.append((rng.choice(["en", "fr", None, "und"]), text))
    return rows + [("en", None), ("en", ""), ("de", "once only"), ("fr", "a a a a a a a a a a a a. a"), ("en", "Long run " * 40000)]


def test_collocations_match_plain_counting(spark, tmp_path):
    rows = made_up(300)
    df = spark.createDataFrame([(i, t, g, 1, "x") for i, (g, t) in enumerate(rows)], "doc_id long, text string, lang string, a int, word string").repartition(5)
    df.write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted(map(tuple, collocation_report(spark, str(tmp_path)).collect()))
    assert got == plain(rows) and len(got) > 100


def test_longer_phrases_and_other_limits(spark):
    rows = made_up(120, seed=8)
    df = spark.createDataFrame(rows, "lang string, text string")
    got = sorted(map(tuple, find_collocations(df, least=4, max_words=4, percent=80, top=20).collect()))
    assert got == plain(rows, 4, 4, 80, 20)


def test_no_texts_give_no_phrases(spark):
    assert find_collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
