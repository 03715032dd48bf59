"""Quality classifier: a factorisation machine over words, structure and metadata.

A document is a sparse vector: hashed words (scaled to length one), shares that
describe its structure, and its recorded length. Besides a weight, every feature
has a short vector, and a pair of features counts with the product of their
vectors. The sum over all pairs takes linear time, since for each dimension

    sum over i < j of v_i x_i v_j x_j = ((sum of v_i x_i)^2 - sum of (v_i x_i)^2) / 2.

The model is fitted on a bounded sample of labelled documents and then scores
every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from covewise.llm.structure import describe
from covewise.llm.words import Words, batch_words

WORD_BITS = 15
RANK = 6
SAMPLE_ROWS = 4000  # labelled documents that the model is fitted on
SHARES = 9
CUT = 0.3


@dataclass
class Rows:
    """Sparse vectors: entry k says that row ``row[k]`` has ``value[k]`` at ``feature[k]``."""

    rows: int
    row: np.ndarray
    feature: np.ndarray
    value: np.ndarray


def features(w: Words, n_chars: np.ndarray) -> Rows:
    """Vectors of a run of texts; ``n_chars`` is the length that the table records, 0 if unknown."""
    bucket = (w.hashes() >> np.uint64(64 - WORD_BITS)).astype(np.int64)
    key, count = np.unique(w.text.astype(np.int64) << WORD_BITS | bucket, return_counts=True)
    row, word = key >> WORD_BITS, key & ((1 << WORD_BITS) - 1)
    norm = np.sqrt(np.bincount(row, weights=count.astype(float) ** 2, minlength=w.texts))
    c = describe(w)
    n, chars = np.maximum(c["n_words"], 1), np.maximum(c["word_chars"], 1)
    shares = np.stack([
        np.ones(w.texts), c["n_repeat_words"] / n, np.minimum(c["n_symbols"] / n, 2), np.minimum(c["n_dup_lines"] / n * 10, 2),
        c["n_capitals"] / chars, np.minimum(c["n_marks"] / n, 2), c["n_digits"] / chars, np.log1p(c["n_words"]) / 10, np.log1p(n_chars) / 12,
    ], axis=1)
    return Rows(w.texts, np.concatenate([row, np.repeat(np.arange(w.texts), SHARES)]),
                np.concatenate([word, np.tile(np.arange(SHARES) + (1 << WORD_BITS), w.texts)]),
                np.concatenate([count / norm[row], shares.ravel()]))


@dataclass
class FactorisationMachine:
    weight: np.ndarray
    vectors: np.ndarray  # one row per dimension

    def margins(self, x: Rows) -> np.ndarray:
        total = np.bincount(x.row, self.weight[x.feature] * x.value, x.rows).astype(float)
        for v in self.vectors:
            part = v[x.feature] * x.value
            total += (np.bincount(x.row, part, x.rows) ** 2 - np.bincount(x.row, part**2, x.rows)) / 2
        return total

    def scores(self, x: Rows) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(x), -30, 30)))

    @classmethod
    def fit(cls, x: Rows, label: np.ndarray, rank: int = RANK, steps: int = 80, rate: float = 0.05, shrink: float = 1e-4) -> FactorisationMachine:
        """Full-batch Adam on the logistic loss, from a fixed start."""
        size = (1 << WORD_BITS) + SHARES
        theta = np.concatenate([np.zeros((1, size)), np.random.default_rng(7).normal(0, 0.05, (rank, size))])
        mean, square = np.zeros_like(theta), np.zeros_like(theta)
        for step in range(1, steps + 1):
            error = (cls(theta[0], theta[1:]).scores(x) - label) / max(1, x.rows)
            pull = error[x.row] * x.value
            slope = np.empty_like(theta)
            slope[0] = np.bincount(x.feature, pull, size)
            for k, v in enumerate(theta[1:], 1):
                part = v[x.feature] * x.value
                slope[k] = np.bincount(x.feature, pull * (np.bincount(x.row, part, x.rows)[x.row] - part), size)
            slope += shrink * theta
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
            theta = theta - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        return cls(theta[0], theta[1:])


def _vectors(docs: DataFrame, make, schema: str) -> DataFrame:
    """Apply ``make(ids, others, vectors)`` to runs of documents; ``docs`` has id, text, length and further columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column(2).fill_null(0).to_numpy(zero_copy_only=False)
            for a, b, w in batch_words(batch.column(1)):
                yield make(batch.slice(a, b - a), features(w, np.maximum(length[a:b], 0)))

    return docs.mapInArrow(run, schema)


def fit_on_sample(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> FactorisationMachine:
    """Fit on at most ``rows`` of ``labels`` (``doc_id, quality``), picked by a hash of the id."""
    sample = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", F.col("quality").cast("double").alias("quality"))
    sample = sample.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)

    def pack(batch: pa.RecordBatch, x: Rows) -> pa.RecordBatch:
        cut = np.searchsorted(np.sort(x.row), np.arange(x.rows + 1))
        order = np.argsort(x.row, kind="stable")
        put = lambda v, kind: [v[order[a:b]].astype(kind).tobytes() for a, b in zip(cut, cut[1:], strict=False)]
        return pa.record_batch({"quality": batch.column(3), "feature": pa.array(put(x.feature, np.int32), pa.binary()),
                                "value": pa.array(put(x.value, np.float32), pa.binary())})

    # the sample is bounded, so it may be broadcast and its vectors collected
    known = docs.select("doc_id", "text", "n_chars").join(F.broadcast(sample), "doc_id").select("doc_id", "text", "n_chars", "quality")
    got = _vectors(known, pack, "quality double, feature binary, value binary").collect()
    feature = [np.frombuffer(r.feature, np.int32) for r in got]
    x = Rows(len(got), np.repeat(np.arange(len(got)), [len(f) for f in feature]).astype(np.int64),
             np.concatenate([*feature, np.zeros(0, np.int32)]), np.concatenate([*(np.frombuffer(r.value, np.float32) for r in got), np.zeros(0, np.float32)]))
    return FactorisationMachine.fit(x, np.array([r.quality for r in got]))


def score_documents(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """``doc_id, score`` for every row of ``docs`` (``doc_id, text, n_chars``); a missing text counts as empty."""
    def put(batch: pa.RecordBatch, x: Rows) -> pa.RecordBatch:
        return pa.record_batch({"doc_id": batch.column(0), "score": model.scores(x)})

    return _vectors(docs.select(F.col("doc_id").cast("long"), "text", F.col("n_chars").cast("long")), put, "doc_id long, score double")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from fitting: a fifth of all, by checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability of good quality for every document, from a model fitted on four fifths of the labels."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    model = fit_on_sample(docs, labels.where(~held_out(F.col("doc_id"))))
    return score_documents(docs, model).select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score", (F.col("score") >= CUT).cast("int").alias("predicted"))
