"""Secret and licence scans against plain expressions. All secrets here are made up for the tests."""

import random
import re

from covewise.llm.automaton import compile_rules
from covewise.llm.licences import scan_licences, scan_text
from covewise.llm.secrets import find_secrets, mask_secrets, scan_secrets

ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def plain(text):
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found, key=lambda s: (s[1], ["assign", "access", "hex"].index(s[0])))


def test_base_secrets_match_plain_expressions():
    rng = random.Random(11)
    parts = ["password", "Token", "api_key", "APIKEY", "secret", ":", "=", " ", "  ", '"', "'", "abc", "abcdef12", "AKIA", "ABCDEFGH12345678", "0123456789abcdef",
             "fade", "é", "\n", ".", "==", "-", "x", "passwd:", "AKIAAKIA"]
    for _ in range(4000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 25)))
        assert [s for s in find_secrets(text) if s[0] in ("assign", "access", "hex")] == plain(text), text


def test_automaton_agrees_with_the_expression():
    rules = ["a(b|cd)*e?", "[ab]{2,3}c", "x{3}", "ab{2,}"]
    machine, rng = compile_rules(rules), random.Random(2)
    for _ in range(1500):
        data = "".join(rng.choice("abcdex") for _ in range(rng.randint(1, 12)))
        state, seen = machine.start, []
        for byte in data.encode():
            state = machine.moves[state | byte]
            seen.append(machine.rules.get(state, frozenset()))
        want = [frozenset(k for k, r in enumerate(rules) if any(re.fullmatch(r, data[a : b + 1]) for a in range(b + 1))) for b in range(len(data))]
        assert seen == want, data


def test_masking_keeps_rows_and_other_columns(spark):
    rows = [(1, "ñ password = hunter22 ok", "a"), (2, None, "b"), (3, "", "c"), (4, "clean text", "d"), (5, "token=" + "0123456789abcdef" * 3, "e"),
            (5, "ghp_" + "Ab1" * 10 + " end", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, secrets string")
    got = sorted(mask_secrets(df).collect(), key=str)
    want = [(1, "ñ [secret] ok", "a"), (2, None, "b"), (3, "", "c"), (4, "clean text", "d"), (5, "[secret]", "e"), (5, "[secret] end", None)]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert scan_secrets(df.limit(0)).count() == 0
    assert {r.doc_id: len(r.secrets) for r in scan_secrets(df).collect() if r.doc_id < 5} == {1: 1, 2: 0, 3: 0, 4: 0}


def test_exact_phrases_by_word():
    text = "É CC-BY 4.0. The General  Public\nLicense; all rights reserved cc by"
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    got = scan_text(text)
    assert got["n_words"] == len(words)
    assert [(p["word"], p["label"]) for p in got["places"]] == [(1, "cc-by"), (6, "gpl"), (9, "reserved"), (12, "cc-by")]


def test_notices_with_errors():
    found = scan_text("foo Licensed undr the Apache Licence, Version 2.0 bar")["notices"]
    assert [(n["label"], n["start"], n["end"]) for n in found] == [("apache-2.0", 1, 9)]
    assert found[0]["errors"] == 2
    assert not scan_text("the apache tribe licensed nothing under version two")["notices"]
    assert [n["label"] for n in scan_text("all right reserved")["notices"]] == ["reserved"]


def test_odd_rows(spark):
    df = spark.createDataFrame([(1, None, 5), (2, "", 6), (2, "x " * 30000 + "cc by", 7)], "doc_id long, text string, n_words int")
    assert sorted((r.doc_id, r.n_words, len(r.places)) for r in scan_licences(df).collect()) == [(1, 0, 0), (2, 0, 0), (2, 30002, 1)]
    assert scan_licences(df.limit(0)).count() == 0
