"""Collocations: phrases whose words stand together more often than apart.

The search goes by relations of occurrences. The first one holds every frequent
word with its position, sorted, and is stored. Joined with itself at adjacent
positions of a piece of text, it gives the occurrences of two-word phrases; these are
grouped and counted, only those of frequent phrases are kept and stored, and they
are joined with the next word in the same way. A relation is stored in runs of
whole pieces in text order, so each join is one pass over sorted rows in place and
nothing but counts is shuffled.

Frequent groups are looked up in a bitmap of fixed size. It never misses one; the
few rare groups that slip through are counted exactly and dropped afterwards.

Phrases are told apart by 64-bit keys of their words. Should two frequent words share a
key, the search starts again with other keys. A rare word with the key of a frequent one
would be taken for it; with a million frequent and a hundred million other words, the
chance that there is any is about 1 in 200,000.

Missing texts are empty, a missing group is ``und``. Repeated rows count as often as
they stand there, other columns don't matter, and ties are ordered by the phrase. An
empty table gives no phrases. Long texts are read whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from covewise.llm.words import SLICE_BYTES, cut_words, hash_ranges, mix, slices
from covewise.session import new_run_dir

BREAKS = b".,;:!?\x0a\x0b\x0c\x0d"  # between pieces
LEAST = 10
MAX_WORDS = 3
INSIDE_PERCENT = 50  # of a phrase's occurrences; where as many lie in one longer phrase, it is dropped
TOP = 2000
NO_GROUP = "und"
BITMAP_BITS = 26
MAX_KEY_TRIES = 5
COUNTED_BYTES = 1 << 20  # of text, counted at once
ROWS_AT_ONCE = 512
RUN_WORDS = 256  # at least, in a stored row; a row ends with a piece

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def _occurrences(batch: pa.RecordBatch, lane: int, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, ...]]:
    """``(data, start, end, text, position, key)`` of the words of runs of texts; ``batch`` holds text and group.

    Positions of neighbours in a piece differ by one, all others by more.
    """
    names = batch.column(1).to_pylist()
    own = {g: k for k, g in enumerate(dict.fromkeys(names))}
    spelled = np.frombuffer("".join(own).encode(), np.uint8)
    ends = np.cumsum([len(g.encode()) for g in own])
    # mixed once more, since a group may be named like a word
    salt = mix(hash_ranges(spelled, np.concatenate([[0], ends[:-1]]).astype(np.int64), ends, lane)) if own else np.zeros(0, np.uint64)
    group = np.array([own[g] for g in names], np.int64)
    for first, last, data, bounds in slices(batch.column(0), slice_bytes):
        data = _LOWER[data]
        w = cut_words(data, bounds, b"\x20\x09" + BREAKS)
        breaks = np.cumsum(np.isin(data, np.frombuffer(BREAKS, np.uint8)))
        piece = breaks[w.start] if len(w.start) else w.start
        apart = np.zeros(len(w.start), np.int64)
        apart[1:] = (piece[1:] != piece[:-1]) | (w.text[1:] != w.text[:-1])
        key = mix(w.hashes(lane) + salt[group[first:last][w.text]])
        yield data, w.start, w.end, first + w.text, np.arange(len(w.start)) + np.cumsum(apart), key.view(np.int64)


def count_words(texts: DataFrame, lane: int, least: int) -> DataFrame:
    """``w1, group, word, a`` for every word that a group holds ``least`` times or more.

    One more row for each group, without ``w1``, counts all its other words.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, start, end, text, _, key in _occurrences(batch, lane, COUNTED_BYTES):
                distinct, at, count = np.unique(key, return_index=True, return_counts=True)
                raw = data.tobytes()
                words = [raw[a:b] for a, b in zip(start[at].tolist(), end[at].tolist(), strict=True)]
                yield pa.record_batch({"w1": distinct, "group": batch.column(1).take(pa.array(text[at])),
                                       "word": pa.array(words, pa.binary()).cast(pa.string()), "a": count})

    counted = texts.mapInArrow(run, "w1 long, group string, word string, a long").groupBy("w1", "group", "word").agg(F.sum("a").alias("a"))
    frequent = lambda c: F.when(F.col("a") >= least, F.col(c)).alias(c)
    return counted.groupBy(frequent("w1"), "group", frequent("word")).agg(F.sum("a").alias("a"))


def _bit(words: list[np.ndarray]) -> np.ndarray:
    """Place in the bitmap of phrases, given the keys of their first words, second words and so on."""
    key = reduce(lambda h, w: h * np.uint64(0x9E3779B97F4A7C15) + w.view(np.uint64), words, np.zeros(1, np.uint64))
    return (mix(key) >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)


def _bitmap(groups: DataFrame, k: int) -> np.ndarray:
    """A bit for every frequent group of ``k`` words, in a table of fixed size."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"bit": 1 + _bit([c.to_numpy() for c in batch.columns])})  # counted from 1

    bits = groups.select(*_words(k)).mapInArrow(run, "bit long")
    # at most 2**26 / 32,768 rows of 4 KB
    rows = bits.groupBy(F.bitmap_bucket_number("bit").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).collect()
    table = np.zeros((1 << BITMAP_BITS) >> 3, np.uint8)
    for r in rows:  # Spark numbers buckets from 1
        table[r.bucket - 1 << 12 : r.bucket << 12] = np.frombuffer(bytes(r.bits), np.uint8)
    return table


def _frequent(table: np.ndarray, words: list[np.ndarray]) -> np.ndarray:
    bit = _bit(words)
    return (table[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)


def _words(k: int) -> list[str]:
    return [f"w{j}" for j in range(1, k + 1)]


def _stored(position: np.ndarray, words: list[np.ndarray]) -> pa.RecordBatch:
    """Rows of a relation: runs of occurrences, each with the ``step`` from the one before (1, or 2 for any longer way) and its words' keys."""
    step = np.full(len(position), 2, np.int8)
    step[1:][np.diff(position) == 1] = 1
    gaps = np.flatnonzero(step == 2)
    starts = gaps[np.unique(gaps // RUN_WORDS, return_index=True)[1]]
    bounds = pa.array(np.append(starts, len(position)).astype(np.int32)) if len(position) else pa.array([0], pa.int32())
    return pa.record_batch([pa.ListArray.from_arrays(bounds, pa.array(c)) for c in (step, *words)], names=["step", *_words(len(words))])


def _relation(k: int) -> str:
    return ", ".join(["step array<byte>", *(f"{c} array<long>" for c in _words(k))])


def frequent_words(texts: DataFrame, words: DataFrame, lane: int) -> DataFrame:
    """The relation of occurrences of frequent words."""
    table = texts.sparkSession.sparkContext.broadcast(_bitmap(words, 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for *_, position, key in _occurrences(batch, lane):
                kept = _frequent(table.value, [key])
                yield _stored(position[kept], [key[kept]])

    return texts.mapInArrow(run, _relation(1))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Positions and word keys of the occurrences in a few hundred stored rows at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            step, *words = (c.flatten().to_numpy() for c in batch.slice(at, ROWS_AT_ONCE).columns)
            yield np.cumsum(step, dtype=np.int64), words


def _adjacent(position: np.ndarray, words: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Phrases longer by a word: sorted rows joined with their neighbours, which overlap in all but one word."""
    at = np.flatnonzero(np.diff(position) == 1)
    return position[at], [w[at] for w in words] + [words[-1][at + 1]]


def count_phrases(relation: DataFrame, k: int, least: int) -> DataFrame:
    """``w1, .., wk, a``: the phrases one word longer than those of ``relation`` that occur ``least`` times or more."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for position, words in _rows(batches):
            yield pa.record_batch(_adjacent(position, words)[1], names=_words(k))

    longer = relation.mapInArrow(run, ", ".join(f"{c} long" for c in _words(k)))
    return longer.groupBy(*_words(k)).agg(F.count("*").alias("a")).where(F.col("a") >= least)


def extend(relation: DataFrame, groups: DataFrame, k: int) -> DataFrame:
    """The relation of occurrences of the ``k``-word phrases in ``groups``, from that of shorter ones."""
    table = relation.sparkSession.sparkContext.broadcast(_bitmap(groups, k))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for position, words in _rows(batches):
            position, words = _adjacent(position, words)
            kept = _frequent(table.value, words)
            yield _stored(position[kept], [w[kept] for w in words])

    return relation.mapInArrow(run, _relation(k))


def _score(groups: dict[int, DataFrame], k: int) -> DataFrame:
    """``w1, .., wk, a, l, r, score`` by the cut that scores least."""
    out = groups[k]
    for cut in range(1, k):
        left = groups[cut].select(*_words(cut), F.col("a").alias(f"l{cut}"))
        right = groups[k - cut].select(*[F.col(f"w{j}").alias(f"w{j + cut}") for j in range(1, k - cut + 1)], F.col("a").alias(f"r{cut}"))
        out = out.join(left, _words(cut)).join(right, _words(k)[cut:])
    def scored(cut: int) -> Column:
        # exact for counts of up to 15 digits
        product = lambda x, y: f"(cast({x} as decimal(15,0)) * cast({y} as decimal(15,0)))"
        score = F.expr(f"cast(1000000 as decimal(7,0)) * {product('a', 'a')} div {product(f'l{cut}', f'r{cut}')}")
        return F.struct(score.alias("score"), F.lit(cut).alias("cut"), F.col(f"l{cut}").alias("l"), F.col(f"r{cut}").alias("r"))

    return out.withColumn("best", F.least(*[scored(c) for c in range(1, k)]) if k > 2 else scored(1)).select(
        *_words(k), "a", "best.l", "best.r", "best.score")


def _outside(phrases: DataFrame, longer: DataFrame | None, k: int, percent: int) -> DataFrame:
    """``phrases`` without those of which ``percent`` or more lie in one phrase that is a word longer.

    A still longer one occurs no more often than the part of it that is one word longer.
    """
    if longer is None:
        return phrases
    parts = [longer.select(*[F.col(f"w{j + s}").alias(f"w{j}") for j in range(1, k + 1)], F.col("a").alias("longer")) for s in (0, 1)]
    most = parts[0].unionByName(parts[1]).groupBy(*_words(k)).agg(F.max("longer").alias("longer"))
    return phrases.join(most, _words(k), "left").where(F.col("longer").isNull() | (100 * F.col("longer") < percent * F.col("a"))).drop("longer")


def _first(phrases: DataFrame, top: int) -> DataFrame:
    """The first ``top`` rows of each group with their rank; first within parts of a group, so that none is sorted whole."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    best = phrases.withColumn("rank", F.row_number().over(Window.partitionBy("group", part).orderBy(*order))).where(F.col("rank") <= top)
    return best.withColumn("rank", F.row_number().over(Window.partitionBy("group").orderBy(*order))).where(F.col("rank") <= top)


def find_collocations(docs: DataFrame, group: str = "lang", least: int = LEAST, max_words: int = MAX_WORDS,
                      percent: int = INSIDE_PERCENT, top: int = TOP) -> DataFrame:
    """``group, rank, phrase, a, l, r, n, score``: the best phrases of two to ``max_words`` words in each group.

    ``a`` counts the phrase and ``n`` all words of the group. Of the ways to cut a phrase
    in two, the one with the least score counts; ``l`` and ``r`` count its parts. The score
    is a million times ``a * a / (l * r)``, rounded down.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "phrases")

    def store(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.select("text", F.coalesce(F.col(group).cast("string"), F.lit(NO_GROUP)).alias("group"))
    for lane in range(MAX_KEY_TRIES):
        counted = store(count_words(texts, lane, least), f"words{lane}")
        words = counted.where(F.col("w1").isNotNull())
        if not words.groupBy("w1").count().where("count > 1").head(1):
            break
    else:
        raise RuntimeError("no keys found that tell all frequent words apart")
    sums = counted.groupBy("group").agg(F.sum("a").alias("n"))
    groups = {1: words.select("w1", "a")}
    relation = store(frequent_words(texts, groups[1], lane), "occurrences1")
    for k in range(2, max_words + 1):
        groups[k] = store(count_phrases(relation, k, least), f"groups{k}")
        if k < max_words:
            relation = store(extend(relation, groups[k], k), f"occurrences{k}")

    found = []
    for k in range(2, max_words + 1):
        phrases = _outside(_score(groups, k), groups.get(k + 1), k, percent)
        for j in range(1, k + 1):
            phrases = phrases.join(words.select(F.col("w1").alias(f"w{j}"), F.col("word").alias(f"word{j}"), *(["group"] if j == 1 else [])), f"w{j}")
        found.append(phrases.select("group", F.concat_ws(" ", *[f"word{j}" for j in range(1, k + 1)]).alias("phrase"), "a", "l", "r", "score"))
    best = _first(reduce(DataFrame.unionByName, found), top)
    return best.join(sums, "group").select(F.col("group").alias(group), "rank", "phrase", "a", "l", "r", "n", "score")


def collocation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first 2,000 collocations of each language."""
    found = find_collocations(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return found.withColumn("rank", F.col("rank").cast("long"))
