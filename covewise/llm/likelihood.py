"""Quality rules: does a document read more like trusted prose or like the raw corpus?

Every four consecutive bytes of a text are hashed into one of a fixed number of
buckets. Two multinomials over the buckets are counted on the whole corpus: one
over all documents, one over those that strict rules accept as prose. A
document's score is the log-likelihood ratio of the two, per n-gram, so that
length does not matter. It is kept if plain length and repetition rules pass and
the score reaches a fixed threshold; nothing is drawn at random.

In scripts without spaces between words, such as Chinese or Thai, two characters
can count as a word. This is so for the choice of trusted documents and for
``keep_good_documents``. ``apply_quality_rules`` reports white-space words, and
its length and repetition rules judge by those.

A missing or empty text has no words and fails. Repeated rows are judged one by
one, each with the same outcome; further columns don't matter. An empty table gives
no rows. Long texts are read whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covewise.llm.structure import describe, per_text, repeated_words, unspaced_characters
from covewise.llm.words import Words, batch_words

BUCKET_BITS = 16
THRESHOLD = -0.5
SMOOTHING = 1.0
WORD_CHARACTERS = 2  # of a script without spaces
BASE = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
VERDICT = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, score double"


def _buckets(w: Words) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the n-gram at each byte, and whether it lies in one text."""
    n = max(0, len(w.data) - 3)
    d = w.data.astype(np.uint32)
    gram = d[:n] | d[1 : n + 1] << np.uint32(8) | d[2 : n + 2] << np.uint32(16) | d[3 : n + 3] << np.uint32(24)
    bucket = (gram * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)
    inside = np.ones(n, dtype=bool)
    for back in (1, 2, 3):
        at = w.bounds[1:-1] - back
        inside[at[(at >= 0) & (at < n)]] = False
    return bucket, inside


def measure(w: Words) -> dict[str, np.ndarray]:
    """The counts of ``describe``, and the length and the repeated part of each text in words of any script."""
    counts, single = describe(w), unspaced_characters(w)
    length, repeated = counts["n_words"], counts["n_repeat_words"]
    if len(single.start):
        length = length + single.per_text() // WORD_CHARACTERS
        repeated = repeated + repeated_words(single, 3 * WORD_CHARACTERS) // WORD_CHARACTERS
    return counts | {"length": length, "repeated": repeated}


def reads_as_prose(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Strict rules that pick the trusted documents."""
    n = counts["length"]
    return ((n >= 50) & (200 * counts["n_symbols"] <= n) & (10 * counts["repeated"] <= n) & (counts["n_dup_lines"] == 0)
            & (2 * counts["n_capitals"] <= n) & (counts["word_chars"] <= 12 * n) & (2 * counts["n_marks"] <= n))


def count_ngrams(docs: DataFrame) -> DataFrame:
    """``bucket, trusted, raw``: n-grams of the trusted and of all documents, one row per filled bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, trusted = np.zeros(1 << BUCKET_BITS, np.int64), np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            for _, _, w in batch_words(batch.column(0)):
                bucket, inside = _buckets(w)
                prose = np.repeat(reads_as_prose(measure(w)), np.diff(w.bounds))[: len(bucket)]
                raw += np.bincount(bucket[inside], minlength=len(raw))
                trusted += np.bincount(bucket[inside & prose], minlength=len(raw))
        at = np.flatnonzero(raw)
        yield pa.record_batch({"bucket": at.astype(np.int32), "trusted": trusted[at], "raw": raw[at]})

    return docs.select("text").mapInArrow(run, "bucket int, trusted long, raw long").groupBy("bucket").agg(
        F.sum("trusted").alias("trusted"), F.sum("raw").alias("raw"))


def log_ratios(docs: DataFrame) -> np.ndarray:
    """Log-ratio of the two multinomials per bucket; the table has a fixed size, so the driver may hold it."""
    raw, trusted = np.zeros(1 << BUCKET_BITS), np.zeros(1 << BUCKET_BITS)
    for r in count_ngrams(docs).toLocalIterator():
        raw[r.bucket], trusted[r.bucket] = r.raw, r.trusted
    if not trusted.any():
        return np.zeros(len(raw), np.float32)  # nothing to compare with
    smooth = lambda c: np.log((c + SMOOTHING) / (c.sum() + SMOOTHING * len(c)))
    return (smooth(trusted) - smooth(raw)).astype(np.float32)


def judge(w: Words, ratios: np.ndarray, threshold: float, any_script: bool) -> dict[str, np.ndarray]:
    """The columns of VERDICT after ``doc_id`` for a run of texts; ``any_script`` counts words as ``measure`` does."""
    counts = measure(w)
    bucket, inside = _buckets(w)
    value = np.zeros(len(w.data))
    value[: len(bucket)] = np.where(inside, ratios[bucket], 0)
    grams = np.maximum(np.diff(w.bounds) - 3, 0)
    score = per_text(value, w.bounds) / np.maximum(grams, 1)
    length, repeated = (counts[k] for k in (("length", "repeated") if any_script else ("n_words", "n_repeat_words")))
    failed = (length < 50) | (100 * repeated > 50 * length)
    return {k: counts[k].astype(np.int64) for k in BASE} | {"base_failed": failed, "kept": ~failed & (score >= threshold), "score": score}


def apply_quality_rules(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row of VERDICT per row of ``docs``, by white-space words."""
    ratios = log_ratios(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, w in batch_words(batch.column(1)):
                yield pa.record_batch({"doc_id": batch.column(0).slice(a, b - a)} | judge(w, ratios, threshold, any_script=False))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, VERDICT)


def keep_good_documents(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, in any script, that the rules keep, with all their columns."""
    ratios, at = log_ratios(docs), docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [judge(w, ratios, threshold, any_script=True)["kept"] for _, _, w in batch_words(batch.column(at))]
            yield batch.filter(pa.array(np.concatenate(kept))) if kept else batch

    return docs.mapInArrow(run, docs.schema)


def quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Structure counts, log-likelihood score and verdict for every document."""
    return apply_quality_rules(spark.read.parquet(f"{base_dir}/documents.parquet"))
