"""Token ids, packing and token files on small made-up texts."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from covewise.llm.binary import read_token_files, write_token_files
from covewise.llm.packing import pack_documents, packed_sequences, shortest_pack_first, slots
from covewise.llm.tokens import TokenEncoder, tokenizer_file

ODD = [None, "", " ", "  ", "a", " a  b", "a   b ", "x\n \n y", "don't  we'll 's", "é  è z", "end<|endoftext|> x", "\x1c \x1d q", "ok 　 ok 12 3,4"]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    parts = ["the", "Ünder", "word,", "\n", " ", "1234", "!!", "\t", "Thing.\nNew", " ", "'s", "$$$"]
    made = [" ".join(rng.choice(parts) for _ in range(rng.randint(0, n))) for n in [3, 10, 40, 400, 3000] * 30]
    return list(enumerate(ODD + made))


PLAIN = Tokenizer.from_file(tokenizer_file())


def whole_ids(text, end):
    """What a plain call of the library gives."""
    return np.array([*PLAIN.encode(text or "", add_special_tokens=False).ids, end], "<u4")


def test_cached_encoding_is_that_of_the_whole_text(rows):
    for _, text in rows:
        assert TokenEncoder.at(tokenizer_file()).encode(text) == whole_ids(text, 0)[:-1].tobytes()


def test_long_texts_and_full_caches_change_no_ids():
    rng = random.Random(2)
    text = " ".join("".join(rng.choice("abcdeé,.1 \n") for _ in range(rng.randint(1, 9))) for _ in range(60000))
    small = TokenEncoder(tokenizer_file(), cached_bytes=100_000)
    for part in (text, text.replace("  ", " ").replace("\n", ""), "x" * 200_000):
        assert small.encode(part) == whole_ids(part, 0)[:-1].tobytes()


def test_end_marks_can_be_kept_as_text():
    safe = TokenEncoder(tokenizer_file(), plain_marks=True)
    end = PLAIN.token_to_id("<|endoftext|>")
    assert end not in np.frombuffer(safe.encode("x <|endoftext|> y"), "<u4") and end in whole_ids("x <|endoftext|> y", 0)


def test_patterns_hold_each_piece_once_with_little_padding():
    rng = random.Random(1)
    histogram = {n: rng.randint(1, 50) for n in rng.sample(range(1, 101), 60)}
    patterns = shortest_pack_first(histogram, 100)
    held = {}
    for pattern, count in patterns:
        assert sum(pattern) <= 100 and count > 0
        for n in pattern:
            held[n] = held.get(n, 0) + count
    assert held == histogram
    used = sum(n * c for n, c in histogram.items())
    assert used / (100 * sum(c for _, c in patterns)) > 0.95
    assert sum(s[2] for s in slots(patterns)) == sum(histogram.values())


def test_packing_places_every_token_once(spark, rows):
    df = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, length int").repartition(4)
    got = pack_documents(df, tokenizer_file(), 64).collect()
    by_doc, by_sequence = {}, {}
    for r in got:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for i, text in rows:
        ids, at = whole_ids(text, 0), 0
        for r in sorted(by_doc.pop(i), key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(ids) and r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    assert not by_doc
    for parts in by_sequence.values():
        at = 0
        for r in sorted(parts, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 64


def test_packed_sequences_hold_the_ids(spark, rows):
    df = spark.createDataFrame(rows[:60], "doc_id long, text string")
    want = {i: whole_ids(t, 0) for i, t in rows[:60]}
    total = 0
    for r in packed_sequences(df, tokenizer_file(), 64).collect():
        assert len(r.ids) == 64
        for p in r.pieces:
            assert r.ids[p.offset : p.offset + p.length] == want[p.doc_id][p.start : p.start + p.length].tolist()
            total += p.length
    assert total == sum(map(len, want.values()))


def test_token_files_round_trip(spark, rows, tmp_path):
    df = spark.createDataFrame([(t, i, "x") for i, t in rows], "text string, doc_id long, file string").repartition(7)
    write_token_files(df, str(tmp_path / "out"), tokenizer_file(), block_ids=100)
    got = {r.doc_id: r for r in read_token_files(spark, str(tmp_path / "out")).collect()}
    at = 0
    for i, text in rows:
        ids = whole_ids(text, 2)
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32, got[i].ids) == (at, len(ids), zlib.crc32(ids.tobytes()), ids.tolist())
        at += len(ids)
    assert len(got) == len(rows)


def test_empty_tables(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(none, tokenizer_file()).count() == 0
    write_token_files(none, str(tmp_path / "out"), tokenizer_file())
    assert read_token_files(spark, str(tmp_path / "out")).count() == 0
