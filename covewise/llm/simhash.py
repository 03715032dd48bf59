"""Near-duplicate documents by SimHash, with candidates pruned on a ring of segments.

A fingerprint's 64 bits are cut into six segments. Two fingerprints that differ
in three bits at most have three equal segments, so each fingerprint is filed
under every choice of three segments. Fingerprints filed together are compared
along the ring of segments: if their distances add up to at most ``d``, some
segment starts a chain whose first k segments differ in at most ``d * k / 6``
bits for every k. Pairs without such a chain are dropped before all bits are
compared.

Equal fingerprints count once throughout, and a file passes on a tree of links
instead of all pairs, so that large groups of copies stay small.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covewise.operators.analytics import connected_components
from covewise.session import ensure_checkpoint_dir

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEGMENTS = 6
SEED = 42
PAIRWISE = 2048  # larger files are filed again by finer parts

_EDGES = [64 * k // SEGMENTS for k in range(SEGMENTS + 1)]
_MASKS = [np.uint64((1 << b) - (1 << a)) for a, b in zip(_EDGES, _EDGES[1:], strict=False)]


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Bits set in over half of the shingles' hashes; ASCII letters count as lower case; 0 without words."""
    words = text.lower().split()  # of bytes: only ASCII letters and ASCII white space
    if not words:
        return 0
    runs = zip(*(words[k:] for k in range(shingle_words)), strict=False) if len(words) >= shingle_words else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(r), SEED) for r in runs], dtype="<u8")
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)]
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, text_hash, bits`` for every row; the 64 bits as a signed number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py() or b"", shingle_words) for t in batch.column(2)], dtype=np.uint64)
            yield pa.record_batch({"doc_id": batch.column(0), "text_hash": batch.column(1), "bits": bits.view(np.int64)})

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary")).mapInArrow(
        run, "doc_id long, text_hash long, bits long")


def chained(diff: np.ndarray, distance: int, length: int = SEGMENTS) -> np.ndarray:
    """Whether some chain of segments keeps within its share of ``distance`` for its first ``length`` steps."""
    parts = np.stack([np.bitwise_count(diff & m) for m in _MASKS]).astype(np.int64)
    found = np.zeros(len(diff), dtype=bool)
    for start in range(SEGMENTS):
        total, ok = np.zeros(len(diff), dtype=np.int64), np.ones(len(diff), dtype=bool)
        for k in range(length):
            total += parts[(start + k) % SEGMENTS]
            ok &= total * SEGMENTS <= distance * (k + 1)
        found |= ok
    return found


def _close(a: np.ndarray, b: np.ndarray, distance: int) -> np.ndarray:
    """Positions where two fingerprints lie within ``distance``: a short chain first, then all bits."""
    diff = a ^ b
    near = np.flatnonzero(chained(diff, distance, 3))
    return near[np.bitwise_count(diff[near]) <= distance]


def _roots(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of all pairs ``a[i], b[i]``; every node then points at its group's first node."""
    while len(a):
        low, high = np.minimum(parent[a], parent[b]), np.maximum(parent[a], parent[b])
        open_ = low != high
        if not open_.any():
            break
        np.minimum.at(parent, high[open_], low[open_])
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return parent


def groups_in_file(bits: np.ndarray, distance: int) -> np.ndarray:
    """For distinct fingerprints: position of the first one that each is linked to within this file."""
    parent = np.arange(len(bits))
    if len(bits) <= PAIRWISE:
        step = max(1, (1 << 18) // max(1, len(bits)))
        for at in range(0, len(bits), step):
            rows = np.arange(at, min(at + step, len(bits)))
            a, b = np.repeat(rows, len(bits)), np.tile(np.arange(len(bits)), len(rows))
            a, b = a[b > a], b[b > a]
            hit = _close(bits[a], bits[b], distance)
            parent = _roots(parent, a[hit], b[hit])
        return parent
    # finer parts of the bits that vary: more of them than bits may differ, so one is equal
    varying = [k for k in range(64) if len(np.unique(bits >> np.uint64(k) & np.uint64(1))) > 1]
    for part in np.array_split(np.array(varying), distance + 1):
        key = bits & np.uint64(sum(1 << int(k) for k in part))
        order = np.argsort(key, kind="stable")
        for members in np.split(order, np.flatnonzero(np.diff(key[order])) + 1):
            if len(members) > 1:
                parent = _roots(parent, members, members[groups_in_file(bits[members], distance)])
    return parent


def _link_files(distance: int):
    """Links within files that arrive sorted by ``file``; a file may run over several batches."""
    def links(file: np.ndarray, bits: np.ndarray) -> pa.RecordBatch:
        a_all, b_all = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        start = np.flatnonzero(np.concatenate([[True], file[1:] != file[:-1]])) if len(file) else np.zeros(0, int)
        size = np.diff(np.append(start, len(file)))
        for d in range(1, 8):  # small files: neighbours at every step, all files at once
            at = np.flatnonzero(np.repeat(size <= 8, size) & (np.arange(len(file)) - np.repeat(start, size) + d < np.repeat(size, size)))
            hit = at[_close(bits[at], bits[at + d], distance)]
            a_all.append(bits[hit].view(np.int64))
            b_all.append(bits[hit + d].view(np.int64))
        for s, n in zip(start[size > 8], size[size > 8], strict=True):
            own = bits[s : s + n]
            parent = groups_in_file(own, distance)
            hit = np.flatnonzero(parent != np.arange(n))
            a_all.append(own[hit].view(np.int64))
            b_all.append(own[parent[hit]].view(np.int64))
        return pa.record_batch({"a": np.concatenate(a_all), "b": np.concatenate(b_all)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, bits = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            file = np.concatenate([file, batch.column(0).to_numpy()])
            bits = np.concatenate([bits, batch.column(1).to_numpy().view(np.uint64)])
            done = int(np.searchsorted(file, file[-1])) if len(file) else 0
            if done:
                yield links(file[:done], bits[:done])
                file, bits = file[done:], bits[done:]
        if len(file):
            yield links(file, bits)

    return run


def file_keys(distance: int) -> list[int]:
    """Masks that keep the segments which two fingerprints within ``distance`` must share, for every choice of them."""
    return [int(np.bitwise_or.reduce([_MASKS[k] for k in chosen])) for chosen in combinations(range(SEGMENTS), SEGMENTS - distance)]


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id, fingerprint, component_id, text_hash``: the smallest id reachable over links of at most ``distance`` bits (5 at most).

    Texts without words, missing ones included, share the fingerprint zero.
    """
    if not 0 <= distance < SEGMENTS:
        raise ValueError(f"distance must be 0 to {SEGMENTS - 1}")
    ensure_checkpoint_dir(docs.sparkSession)
    marked = fingerprints(docs, shingle_words).checkpoint()
    first = marked.groupBy("bits").agg(F.min("doc_id").alias("first_doc"))
    signed = [m - (1 << 64) if m >> 63 else m for m in file_keys(distance)]
    filed = first.select("bits", F.explode(F.array(*[F.xxhash64(F.lit(k), F.col("bits").bitwiseAND(F.lit(m))) for k, m in enumerate(signed)])).alias("file"))
    pairs = filed.select("file", "bits").repartition("file").sortWithinPartitions("file").mapInArrow(_link_files(distance), "a long, b long")
    links = pairs.dropDuplicates().checkpoint()
    # both ends of a link are members of the group named by its second end
    ends = links.select(F.col("a").alias("bits"), F.col("b").alias("tok")).unionByName(links.select(F.col("b").alias("bits"), F.col("b").alias("tok")))
    edges = ends.join(first, "bits").select(F.col("first_doc").alias("rec"), "tok")
    labels = connected_components(edges, edges.select("rec"))
    grouped = first.join(labels, F.col("first_doc") == F.col("rec"), "left").select("bits", F.coalesce("lab", "first_doc").alias("component_id"))
    return marked.join(grouped, "bits").select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id", "text_hash")


def keep_first_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """The rows of ``docs``, with all columns, whose id is the smallest of its near-duplicate group.

    Rows without an id are kept, since nothing tells which of them came first.
    Where rows share an id, each text is judged by its own group, so a text that
    stands nowhere else is never lost; rows equal in id and text stay together.
    """
    groups = near_duplicates(docs, shingle_words, distance)
    others = groups.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("other_id"), F.col("text_hash").alias("other_text")).dropDuplicates()
    return docs.join(others, (docs["doc_id"] == others["other_id"]) & (F.xxhash64(docs["text"]) == others["other_text"]), "left_anti")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(f"{base_dir}/documents.parquet"))
