"""Packing of tokenised documents into sequences of a fixed length.

Documents are cut into pieces no longer than a sequence. Which lengths go
together is decided on the histogram of piece lengths alone (shortest pack
first): lengths are placed longest first, each into the emptiest pack that has
room, for all packs of the same filling at once. The outcome is a list of
patterns with the number of sequences each makes; its size depends on the
sequence length and not on the corpus. Pieces of a length are then numbered,
and number k takes the k-th slot that the patterns hold for that length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covewise.llm.ranks import number_within
from covewise.llm.tokens import TokenEncoder, tokenizer_file
from covewise.session import ensure_checkpoint_dir

SEQUENCE_TOKENS = 1024
END_ID = 0
PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
SLOT = "length long, first_rank long, ranks long, first_sequence long, offset long"


def shortest_pack_first(histogram: dict[int, int], size: int) -> list[tuple[tuple[int, ...], int]]:
    """``(lengths, number of sequences)`` for every packing pattern of the histogram's pieces."""
    packs: dict[int, dict[tuple[int, ...], int]] = defaultdict(dict)  # by room left

    def add(room: int, pattern: tuple[int, ...], count: int) -> None:
        if count:
            packs[room][pattern] = packs[room].get(pattern, 0) + count

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            room = max((r for r, held in packs.items() if held), default=0)
            if room < length:
                each = size // length
                add(size - each * length, (length,) * each, left // each)
                add(size - left % each * length, (length,) * (left % each), int(left % each > 0))
                break
            pattern, count = packs[room].popitem()
            used = min(count, left)
            add(room, pattern, count - used)
            add(room - length, (*pattern, length), used)
            left -= used
    return [(pattern, count) for held in packs.values() for pattern, count in held.items()]


def slots(patterns: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """Rows of SLOT: which ranks of a length go to which sequences, and where in them."""
    rows, next_rank, sequence = [], defaultdict(int), 0
    for pattern, count in patterns:
        offset = 0
        for length in pattern:
            rows.append((length, next_rank[length], count, sequence, offset))
            next_rank[length] += count
            offset += length
        sequence += count
    return rows


def cut_into_pieces(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID,
                    with_ids: bool = False) -> DataFrame:
    """Rows of PIECE for every document, each with ``end_id`` after its last token.

    A missing text counts as empty. ``with_ids`` adds the ids as ``ids array<int>``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = TokenEncoder.at(tokenizer), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encoder.encode(text.as_py()) + end
                total = len(ids) // 4
                for start in range(0, total, size):
                    part = ids[4 * start : 4 * (start + size)]
                    rows.append((doc_id, start, len(part) // 4, zlib.crc32(part), total, *([np.frombuffer(part, "<i4")] * with_ids)))
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
            kinds = [pa.int64()] * 5 + [pa.list_(pa.int32())] * with_ids
            columns = list(zip(*rows, strict=True)) or [[]] * len(kinds)
            yield pa.record_batch([pa.array(c, type=k) for c, k in zip(columns, kinds, strict=True)], names=names + ["ids"] * with_ids)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECE + ", ids array<int>" * with_ids)


def place(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces (``doc_id, start, length``, none longer than ``size``).

    ``pieces`` is read twice, so pass a stored or checkpointed table.
    """
    spark = pieces.sparkSession
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `size` rows
    # the table of slots has a size that the sequence length bounds, whatever the corpus
    table = F.broadcast(spark.createDataFrame(slots(shortest_pack_first(histogram, size)), SLOT).withColumnRenamed("length", "_length"))
    numbered = number_within(pieces, "length", [F.col("doc_id"), F.col("start")], "_rank", sum(histogram.values()))
    within = (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("first_rank")) & (F.col("_rank") < F.col("first_rank") + F.col("ranks"))
    return numbered.join(table, within).withColumn("sequence_id", F.col("first_sequence") + F.col("_rank") - F.col("first_rank")).select(
        *pieces.columns, "sequence_id", "offset")


def pack_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Where every piece of every document lies: PIECE with ``sequence_id`` and ``offset``.

    Repeated rows are packed as often as they occur. An empty table gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    return place(cut_into_pieces(docs, tokenizer, size, end_id).checkpoint(), size)


def packed_sequences(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID, pad_id: int = 0) -> DataFrame:
    """The sequences themselves: ``sequence_id``, ``ids`` padded to ``size``, and ``pieces`` telling whose tokens they are."""
    ensure_checkpoint_dir(docs.sparkSession)
    placed = place(cut_into_pieces(docs, tokenizer, size, end_id, with_ids=True).checkpoint(), size)
    parts = F.array_sort(F.collect_list(F.struct("offset", "length", "doc_id", "start", "ids")))  # a sequence has `size` tokens at most
    ids = F.flatten(F.transform("parts", lambda p: p["ids"]))
    return placed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.concat(ids, F.array_repeat(F.lit(pad_id), F.lit(size) - F.size(ids))).alias("ids"),
        F.transform("parts", lambda p: F.struct(p["offset"].alias("offset"), p["length"].alias("length"), p["doc_id"].alias("doc_id"),
                                                p["start"].alias("start"))).alias("pieces"))


def document_packing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every piece of every document with its place in sequences of 1,024 tokens."""
    return pack_documents(spark.read.parquet(f"{base_dir}/documents.parquet"), tokenizer_file())
