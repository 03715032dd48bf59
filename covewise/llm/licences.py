"""Licence notices in texts, also where they were mistyped.

Texts are reduced to lower-case words joined by one space. Exact phrases are
looked up directly. Longer notices may hold a few errors: a notice with at most
k errors, cut into k + 1 parts, has one part without any, so the parts are
searched exactly and only their surroundings are matched with errors allowed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PHRASES = {b"cc by": "cc-by", b"general public license": "gpl", b"all rights reserved": "reserved"}
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "licensed under the apache license version 2 0": "apache-2.0",
    "redistribution and use in source and binary forms with or without modification": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
    "gnu lesser general public license": "lgpl",
    "gnu general public license": "gpl",
    "creative commons attribution": "cc-by",
    "all rights reserved": "reserved",
    "released into the public domain": "public-domain",
}
ERROR_SHARE = 0.08  # of a notice's letters
# ASCII letters to lower case; other ASCII characters but digits to a space
_FOLD = bytes(c if chr(c).isdigit() or 97 <= c <= 122 or c >= 128 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))


@dataclass
class Notice:
    label: str
    size: int
    errors: int
    parts: list[tuple[int, bytes]]
    pattern: regex.Pattern

    @classmethod
    def of(cls, text: str, label: str) -> Notice:
        errors = int(len(text) * ERROR_SHARE)
        cuts = [len(text) * k // (errors + 1) for k in range(errors + 2)]
        parts = [(a, text[a:b].encode()) for a, b in zip(cuts, cuts[1:], strict=False)]
        return cls(label, len(text), errors, parts, regex.compile(rb"(?b)(?<![^ ])(?:" + text.encode() + rb"){e<=%d}(?![^ ])" % errors))

    def find(self, words: bytes) -> Iterator[tuple[int, int, int]]:
        """``(start, end, errors)`` of the places where the notice stands with few enough errors."""
        windows = []
        for offset, part in self.parts:
            at = words.find(part)
            while at >= 0:
                windows.append((max(0, at - offset - self.errors - 1), at - offset + self.size + self.errors + 1))
                at = words.find(part, at + 1)
        done = 0
        for begin, end in sorted(windows):
            if m := self.pattern.search(words, max(begin, done), max(end, 0)):
                done = m.end()
                yield m.start(), m.end(), sum(m.fuzzy_counts)


_NOTICES = [Notice.of(text, label) for text, label in NOTICES.items()]


def scan_text(text: str | None) -> dict:
    """Words, exact places and notices of one text. Places count words from 0."""
    pieces = (text or "").encode().translate(_FOLD).split()
    words = b" ".join(pieces)
    framed, places = b" " + words + b" ", []
    for phrase, label in PHRASES.items():
        at = framed.find(b" " + phrase + b" ")
        while at >= 0:
            places.append((at, label))
            at = framed.find(b" " + phrase + b" ", at + 1)
    notices = [(n, *place) for n in _NOTICES for place in n.find(words)]
    word, number, last = {}, 0, 0  # number of the word at each byte that matters
    for at in sorted({at for at, _ in places} | {at for _, a, b, _ in notices for at in (a, b)}):
        word[at] = number = number + words.count(b" ", last, at)
        last = at
    found = [{"label": n.label, "start": word[a], "end": word[b] + 1, "errors": e, "score": 1 - e / n.size} for n, a, b, e in notices]
    return {"n_words": len(pieces), "places": [{"word": word[at], "label": x} for at, x in sorted(places)], "notices": found}


def scan_licences(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, places, notices`` for every row: exact phrases by word, and notices with their errors."""
    place = pa.list_(pa.struct([("word", pa.int64()), ("label", pa.string())]))
    notice = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("errors", pa.int64()), ("score", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [scan_text(t.as_py()) for t in batch.column(1)]
            kinds = {"n_words": pa.int64(), "places": place, "notices": notice}
            yield pa.record_batch({"doc_id": batch.column(0)} | {k: pa.array([f[k] for f in found], type=t) for k, t in kinds.items()})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_words long, places array<struct<word:long,label:string>>, "
             "notices array<struct<label:string,start:long,end:long,errors:long,score:double>>")


def licence_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence labels and their places for every document."""
    found = scan_licences(spark.read.parquet(f"{base_dir}/documents.parquet"))
    base, own = F.col("places.label"), F.col("notices.label")
    labels = lambda a: F.array_join(F.array_sort(F.array_distinct(a)), ",")
    exact = F.when(F.size("places") > 0, 1.0).otherwise(0.0)
    return found.select("doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min("places.word").alias("first_word"),
                        F.array_max("places.word").alias("last_word"), labels(base).alias("base_labels"), labels(F.concat(base, own)).alias("labels"),
                        F.greatest(exact, F.coalesce(F.array_max("notices.score"), F.lit(0.0))).alias("score"))
