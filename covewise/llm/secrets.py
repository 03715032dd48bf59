"""Secrets in texts: passwords, access keys, tokens and private keys.

All rules are scanned at once by one automaton. Where it reports the end of a
match, the rule's own expression gives the start, and short values are dropped.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from covewise.llm.automaton import Automaton, compile_rules, either_case

NAMES = "|".join(either_case(w) for w in ("password", "passwd", "secret", "token")) + f"|{either_case('api')}_?{either_case('key')}"
# kind: expression, and the least length of its last group (or of the match)
RULES = {
    "assign": (rf"""({NAMES})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
    "access": ("AKIA[A-Z0-9]+", 20),
    "hex": ("[0-9a-f]{24,}", 24),
    "bearer": ("gh[oprsu]_[A-Za-z0-9]+", 24),
    "webtoken": (r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
    "private": ("-----BEGIN [A-Z ]*PRIVATE KEY-----", 27),
}
BASE = ["assign", "access", "hex"]
SPAN = "array<struct<kind:string,start:int,end:int>>"


@lru_cache(maxsize=1)
def _scanner() -> tuple[Automaton, list[tuple[str, re.Pattern, int]]]:
    return compile_rules([rule for rule, _ in RULES.values()]), [(k, re.compile(r.encode()), n) for k, (r, n) in RULES.items()]


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` in characters, by start and then by kind; matches of one kind don't overlap."""
    data = (text or "").encode()
    automaton, rules = _scanner()
    done, found = [0] * len(rules), []
    for rule, end in automaton.ends(data):
        kind, pattern, least = rules[rule]
        if end <= done[rule] or not (m := pattern.search(data, done[rule])):
            continue
        done[rule] = m.end()
        if len(m[m.lastindex or 0]) >= least:
            found.append((m.start(), rule, kind, len(m[0])))
    spans, chars, last = [], 0, 0
    for at, _, kind, size in sorted(found):  # from bytes to characters; a secret is ASCII
        chars, last = chars + len(data[last:at].decode()), at
        spans.append((kind, chars, chars + size))
    return spans


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id, secrets`` for every row, the secrets as an array of kind, start and end. A missing text has none."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in find_secrets(t.as_py())] for t in batch.column(1)]
            yield pa.record_batch({"doc_id": batch.column(0), "secrets": pa.array(found, type=kind)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, f"doc_id long, secrets {SPAN}")


def mask_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; all rows and columns stay."""
    at = docs.columns.index("text")

    def clean(text: str | None) -> str | None:
        if not (spans := find_secrets(text)):
            return text
        out, last = [], 0
        for _, start, end in spans:
            if end > last:
                out += [text[last:start], mask] if start >= last else []
                last = end
        return "".join(out) + text[last:]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.set_column(at, batch.schema.field(at), pa.array([clean(t.as_py()) for t in batch.column(at)], type=batch.column(at).type))

    return docs.mapInArrow(run, docs.schema)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and place of secrets in every document."""
    found = scan_secrets(spark.read.parquet(f"{base_dir}/documents.parquet"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("secrets", lambda s: s["kind"].isin(BASE))
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in BASE],
                        F.sha2(_joined(base).cast("binary"), 256).alias("base_sha256"), _joined(F.col("secrets")).alias("spans"))
