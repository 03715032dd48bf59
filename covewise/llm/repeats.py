"""Removal of passages that stand in an earlier document.

A window is ``width`` consecutive words of one document. Every word covered by
a window whose word sequence also starts in a document with a smaller id is
removed. Corpora hold far more windows than can be shuffled with their place,
and most stand in one document only, so the work is done in two passes:

1. Documents are dealt into units of a few megabytes. Each unit makes a
   count-min sketch of its windows: one very wide row of counters, stored
   sparsely and cut into slices. The sketches are merged slice by slice.
   Counters only ever overestimate, so a window counted once is surely unique.
2. Each unit looks up its windows in the merged counters and sends only those
   estimated to be repeated, once per unit, to be grouped exactly (by 96 hash
   bits). What comes back says which of its windows start in an earlier document.

A window shared by a large part of the corpus reaches its group once per unit,
not once per document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covewise.llm.words import batch_words, whole_windows, window_hashes

WIDTH = 13
UNIT_BYTES = 8 << 20
SLICE_WINDOWS = 1 << 21
LAST = np.iinfo(np.int64).max  # stands for a missing document id


def _pack(cells: np.ndarray) -> bytes:
    """Sorted 32-bit counters as compressed byte planes of their differences."""
    steps = np.diff(cells, prepend=np.uint32(0)).astype("<u4")
    return zstandard.compress(np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 4).T).tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), dtype=np.uint8).reshape(4, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<u4").ravel(), dtype=np.uint32)


def _windows(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First hash, second hash and document id of every window of a unit."""
    ids = table.column("doc_id").combine_chunks().fill_null(LAST).to_numpy(zero_copy_only=False)
    first, second, doc = [], [], []
    for a, b, w in batch_words(table.column("text")):
        ok = whole_windows(w.text, width)
        first.append(window_hashes(w.hashes(0), width)[ok])
        second.append((window_hashes(w.hashes(1), width)[ok] >> np.uint64(32)).astype(np.uint32))
        doc.append(ids[a:b][w.text[: len(ok)][ok]])
    if not first:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint32), np.zeros(0, np.int64)
    return np.concatenate(first), np.concatenate(second), np.concatenate(doc)


def _cells(first: np.ndarray, slice_bits: int) -> np.ndarray:
    return first >> np.uint64(32 - slice_bits)


def _by_slice(keys: np.ndarray, shift: int, slices: int) -> Iterator[tuple[int, int, int]]:
    """``(slice, from, to)`` for the filled slices of sorted keys."""
    edges = np.searchsorted(keys >> np.uint64(shift), np.arange(slices + 1, dtype=np.uint64)) if shift < 64 else np.array([0, len(keys)])
    for s in np.flatnonzero(np.diff(edges)):
        yield int(s), int(edges[s]), int(edges[s + 1])


def _sketch(width: int, slice_bits: int):
    def run(table: pa.Table) -> pa.Table:
        unit = table.column("unit")[0].as_py()
        cells, count = np.unique(_cells(_windows(table, width)[0], slice_bits), return_counts=True)
        rows = [(s, unit, _pack((cells[a:b] & np.uint64(0xFFFFFFFF)).astype(np.uint32)), np.packbits(count[a:b] > 1).tobytes())
                for s, a, b in _by_slice(cells, 32, 1 << slice_bits)]
        return _table(rows, SKETCH)
    return run


SKETCH = {"slice": pa.int64(), "unit": pa.int64(), "cells": pa.binary(), "often": pa.binary()}
FOUND = {"unit": pa.int64(), "slice": pa.int64(), "repeated": pa.binary()}
ENTRY = {"slice": pa.int64(), "unit": pa.int64(), "first": pa.binary(), "second": pa.binary(), "doc": pa.binary(), "several": pa.binary()}
ANSWER = {"unit": pa.int64(), "first": pa.binary(), "second": pa.binary(), "own": pa.binary()}
RESULT = {"doc_id": pa.int64(), "n_words": pa.int64(), "n_removed": pa.int64(), "kept_text": pa.string()}


def _ddl(schema: dict[str, pa.DataType]) -> str:
    names = {pa.int64(): "long", pa.binary(): "binary", pa.string(): "string"}
    return ", ".join(f"{k} {names[v]}" for k, v in schema.items())


def _table(rows: list[tuple], schema: dict[str, pa.DataType]) -> pa.Table:
    columns = list(zip(*rows, strict=True)) if rows else [[] for _ in schema]
    return pa.table({k: pa.array(c, type=t) for (k, t), c in zip(schema.items(), columns, strict=True)})


def _bits(packed: bytes, n: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(packed, dtype=np.uint8), count=n).astype(bool)


def _merge_sketches(table: pa.Table) -> pa.Table:
    """Adds up one slice of all units' sketches; tells each unit which of its counters reach two."""
    units, slice_no = table.column("unit").to_pylist(), table.column("slice")[0].as_py()
    cells = [_unpack(x) for x in table.column("cells").to_pylist()]
    often = [_bits(x, len(c)) for x, c in zip(table.column("often").to_pylist(), cells, strict=True)]
    _, at = np.unique(np.concatenate(cells), return_inverse=True)
    total = np.bincount(at, weights=np.concatenate(often) + 1.0)
    repeated = np.split(total[at] > 1, np.cumsum([len(c) for c in cells])[:-1])
    return _table([(u, slice_no, np.packbits(r).tobytes()) for u, r in zip(units, repeated, strict=True)], FOUND)


def _repeated_windows(width: int, slice_bits: int):
    """The unit's windows estimated to be repeated, each once with its smallest document."""
    def run(table: pa.Table, found: pa.Table) -> pa.Table:
        if not table.num_rows or not found.num_rows:
            return _table([], ENTRY)
        unit = table.column("unit")[0].as_py()
        first, second, doc = _windows(table, width)
        cells, at = np.unique(_cells(first, slice_bits), return_inverse=True)
        repeated = np.zeros(len(cells), dtype=bool)
        bits = dict(zip(found.column("slice").to_pylist(), found.column("repeated").to_pylist(), strict=True))
        for s, a, b in _by_slice(cells, 32, 1 << slice_bits):
            repeated[a:b] = _bits(bits[s], b - a)
        pick = repeated[at]
        first, second, doc = first[pick], second[pick], doc[pick]
        order = np.lexsort((doc, second, first))
        first, second, doc = first[order], second[order], doc[order]
        start = np.ones(len(first), dtype=bool)
        start[1:] = (first[1:] != first[:-1]) | (second[1:] != second[:-1])
        begin = np.flatnonzero(start)
        last = np.append(begin[1:], len(first)) - 1
        several = doc[last] > doc[begin] if len(begin) else np.zeros(0, bool)
        first, second, doc = first[begin], second[begin], doc[begin]
        rows = [(s, unit, first[a:b].tobytes(), second[a:b].tobytes(), doc[a:b].tobytes(), np.packbits(several[a:b]).tobytes())
                for s, a, b in _by_slice(first, 64 - slice_bits, 1 << slice_bits)]
        return _table(rows, ENTRY)
    return run


def _group_exactly(table: pa.Table) -> pa.Table:
    """Groups one slice of the windows; answers each unit where an earlier document has the window."""
    read = lambda name, kind: [np.frombuffer(x, dtype=kind) for x in table.column(name).to_pylist()]
    parts = read("first", np.uint64)
    size = [len(x) for x in parts]
    first, second, doc = np.concatenate(parts), np.concatenate(read("second", np.uint32)), np.concatenate(read("doc", np.int64))
    several = np.concatenate([_bits(x, n) for x, n in zip(table.column("several").to_pylist(), size, strict=True)])
    order = np.lexsort((doc, second, first))
    start = np.ones(len(order), dtype=bool)
    start[1:] = (first[order][1:] != first[order][:-1]) | (second[order][1:] != second[order][:-1])
    smallest = np.empty(len(order), dtype=np.int64)
    smallest[order] = doc[order][start][np.cumsum(start) - 1]
    own = smallest == doc
    tell = ~own | several
    rows, a = [], 0
    for unit, n in zip(table.column("unit").to_pylist(), size, strict=True):
        t = tell[a : a + n]
        if t.any():
            rows.append((unit, first[a : a + n][t].tobytes(), second[a : a + n][t].tobytes(), np.packbits(own[a : a + n][t]).tobytes()))
        a += n
    return _table(rows, ANSWER)


def _remove(width: int):
    def run(table: pa.Table, answer: pa.Table) -> pa.Table:
        if not table.num_rows:
            return _table([], RESULT)
        gone = _windows_to_remove(table, answer, width)
        out, seen = [], 0
        for a, b, w in batch_words(table.column("text")):
            ok = np.flatnonzero(whole_windows(w.text, width))
            hit = ok[gone[seen : seen + len(ok)]]
            seen += len(ok)
            edge = np.zeros(len(w.start) + 1, dtype=np.int64)
            np.add.at(edge, hit, 1)
            np.add.at(edge, hit + width, -1)
            covered = np.cumsum(edge[:-1]) > 0
            n_words = w.per_text()
            removed = np.bincount(w.text[covered], minlength=w.texts)
            out.append(pa.table({
                "doc_id": table.column("doc_id").slice(a, b - a), "n_words": n_words, "n_removed": removed.astype(np.int64),
                "kept_text": _kept_text(w, ~covered),
            }))
        return pa.concat_tables(out).cast(pa.schema(list(RESULT.items())))
    return run


def _windows_to_remove(table: pa.Table, answer: pa.Table, width: int) -> np.ndarray:
    first, second, doc = _windows(table, width)
    gone = np.zeros(len(first), dtype=bool)
    if not answer.num_rows or not len(first):
        return gone
    parts = [np.frombuffer(x, dtype=np.uint64) for x in answer.column("first").to_pylist()]
    known = np.concatenate(parts)
    known2 = np.concatenate([np.frombuffer(x, dtype=np.uint32) for x in answer.column("second").to_pylist()])
    own = np.concatenate([_bits(x, len(p)) for x, p in zip(answer.column("own").to_pylist(), parts, strict=True)])
    order = np.lexsort((known2, known))
    known, known2, own = known[order], known2[order], own[order]
    # windows that share the first hash but not the second are told apart by trying each entry of the run
    at = np.searchsorted(known, first)
    match = np.full(len(first), -1)
    left = np.flatnonzero(at < len(known))
    while len(left):
        left = left[known[at[left]] == first[left]]
        same = known2[at[left]] == second[left]
        match[left[same]] = at[left[same]]
        left = left[~same]
        at[left] += 1
        left = left[at[left] < len(known)]
    hit = np.flatnonzero(match >= 0)
    smallest = np.full(len(known), LAST)
    np.minimum.at(smallest, match[hit], doc[hit])
    gone[hit] = ~own[match[hit]] | (doc[hit] > smallest[match[hit]])
    return gone


def _kept_text(w, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    edge = np.zeros(len(w.data) + 1, dtype=np.int8)
    edge[w.start[kept]] = 1
    edge[w.end[kept]] -= 1
    take = np.cumsum(edge[:-1], dtype=np.int8).astype(bool)
    text = w.text[kept]
    follows = np.zeros(len(text), dtype=bool)
    follows[:-1] = text[1:] == text[:-1]
    gap = w.end[kept][follows]  # the separator after a word that another kept word follows
    data = w.data.copy()
    data[gap] = 0x20
    take[gap] = True
    offsets = np.concatenate([[0], np.cumsum(take)])[w.bounds].astype(np.int32)
    return pa.StringArray.from_buffers(w.texts, pa.py_buffer(offsets), pa.py_buffer(data[take].tobytes()))


def remove_repeated_passages(docs: DataFrame, width: int = WIDTH, unit_bytes: int = UNIT_BYTES,
                             slice_windows: int = SLICE_WINDOWS) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_text`` for every row of ``docs`` (``doc_id`` long, ``text``).

    Words are runs of characters other than ASCII white space. A missing text
    has no words; a missing id counts as the largest; rows that share an id
    never remove each other's words. Other columns are ignored.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    units = max(1, math.ceil(size / unit_bytes))
    slice_bits = min(24, max(0, math.ceil(math.log2(max(1, size / 6 / slice_windows)))))
    dealt = docs.select(F.pmod(F.xxhash64("doc_id"), F.lit(units)).alias("unit"), F.col("doc_id").cast("long").alias("doc_id"),
                        "text").repartition(units, "unit")
    sketches = dealt.groupBy("unit").applyInArrow(_sketch(width, slice_bits), _ddl(SKETCH))
    found = sketches.groupBy("slice").applyInArrow(_merge_sketches, _ddl(FOUND))
    entries = dealt.groupBy("unit").cogroup(found.groupBy("unit")).applyInArrow(_repeated_windows(width, slice_bits), _ddl(ENTRY))
    answers = entries.groupBy("slice").applyInArrow(_group_exactly, _ddl(ANSWER))
    return dealt.groupBy("unit").cogroup(answers.groupBy("unit")).applyInArrow(_remove(width), _ddl(RESULT))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the passages of 13 or more words that an earlier document has."""
    out = remove_repeated_passages(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
