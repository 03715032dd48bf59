"""Token files: ids of a corpus in document order, as compressed byte planes.

A file holds blocks of a fixed number of ids. The four bytes of each id go to
four planes, so that the nearly constant high bytes lie together, and every
plane is compressed with zstandard. After the blocks come the documents' ids and
lengths, then an index with the place of every plane, then the index's own place:

    plane 0..3 of block 0 | plane 0..3 of block 1 | ... | documents | index | 8 bytes | TOKPLANE

Each Spark task writes the documents of one range of ids into a file under a
name of its own, and reports it. Only files named in the stored list of reports
count, so a task that is lost and run again leaves nothing wrong behind.
"""

from __future__ import annotations

import json
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from covewise.llm.tokens import TokenEncoder, tokenizer_file
from covewise.session import new_run_dir

BLOCK_IDS = 1 << 16
END_ID = 2
MAGIC = b"TOKPLANE"
REPORT = "part long, file string, documents long, tokens long"


class TokenFileWriter:
    """Writes documents one after another; memory holds one block, and the documents' lengths."""

    def __init__(self, out, block_ids: int = BLOCK_IDS):
        self.out, self.block_bytes = out, 4 * block_ids
        self.at, self.index, self.rest = 0, [], bytearray()
        self.docs: list[int | None] = []
        self.lengths: list[int] = []

    def _put(self, data: bytes) -> tuple[int, int]:
        self.out.write(data)
        self.at += len(data)
        return self.at - len(data), len(data)

    def _block(self, raw: bytes) -> None:
        planes = np.frombuffer(raw, np.uint8).reshape(-1, 4).T
        self.index.append([self._put(zstandard.compress(np.ascontiguousarray(p).tobytes(), 3)) for p in planes])

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.docs.append(doc_id)
        self.lengths.append(len(ids) // 4)
        self.rest += ids
        while len(self.rest) >= self.block_bytes:
            self._block(bytes(self.rest[: self.block_bytes]))
            del self.rest[: self.block_bytes]

    def close(self) -> None:
        if self.rest:
            self._block(bytes(self.rest))
        documents = pa.record_batch({"doc_id": pa.array(self.docs, pa.int64()), "length": pa.array(self.lengths, pa.int64())})
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, documents.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            stream.write_batch(documents)
        place = self._put(sink.getvalue().to_pybytes())
        index = json.dumps({"documents": place, "blocks": self.index}).encode()
        at, size = self._put(index)
        self._put(struct.pack("<II", size, 0) + MAGIC)


class TokenFile:
    """Reads a token file from anything that offers ``seek`` and ``read``."""

    def __init__(self, source):
        self.source = source
        source.seek(0, 2)
        end = source.tell()
        tail = self._get(end - 16, 16)
        if tail[8:] != MAGIC:
            raise ValueError("not a token file, or one that was cut short")
        size = struct.unpack("<II", tail[:8])[0]
        self.index = json.loads(self._get(end - 16 - size, size))

    def _get(self, at: int, size: int) -> bytes:
        self.source.seek(at)
        return self.source.read(size)

    def block(self, k: int) -> bytes:
        """The ids of one block, as little-endian unsigned 32-bit integers."""
        planes = [np.frombuffer(zstandard.decompress(self._get(*p)), np.uint8) for p in self.index["blocks"][k]]
        return np.stack(planes, axis=1).tobytes()

    def documents(self) -> Iterator[tuple[int | None, bytes]]:
        """``(doc_id, ids)`` in file order."""
        table = pa.ipc.open_stream(self._get(*self.index["documents"])).read_all()
        rest, k = bytearray(), 0
        for doc_id, length in zip(table.column("doc_id").to_pylist(), table.column("length").to_pylist(), strict=True):
            while len(rest) < 4 * length:
                rest += self.block(k)
                k += 1
            yield doc_id, bytes(rest[: 4 * length])
            del rest[: 4 * length]


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID, block_ids: int = BLOCK_IDS) -> DataFrame:
    """Write all documents in ascending ``doc_id`` order; returns one row of REPORT per file.

    A missing text counts as empty, a missing id comes first, and rows that
    share an id follow each other. ``folder`` must be new and reachable by every
    executor. The reports are stored in it as ``reports.parquet``.
    """
    target = folder.rstrip("/")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = TokenEncoder.at(tokenizer), np.array([end_id], "<u4").tobytes()
        files, root = fs.FileSystem.from_uri(target)
        name, writer, out = f"{uuid.uuid4().hex}.tokens", None, None
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if writer is None:
                    files.create_dir(root, recursive=True)
                    out = files.open_output_stream(f"{root}/{name}")
                    writer = TokenFileWriter(out, block_ids)
                writer.add(doc_id, encoder.encode(text.as_py()) + end)
        if writer:
            writer.close()
            out.close()
            yield pa.record_batch({"part": pa.array([TaskContext.get().partitionId()], pa.int64()), "file": [name],
                                   "documents": pa.array([len(writer.docs)], pa.int64()), "tokens": pa.array([sum(writer.lengths)], pa.int64())})

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, REPORT).write.parquet(f"{target}/reports.parquet")
    return docs.sparkSession.read.parquet(f"{target}/reports.parquet")


def read_token_files(spark: SparkSession, folder: str, digest_only: bool = False) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` and, unless ``digest_only``, ``ids array<int>`` of every stored document.

    ``start`` counts the tokens of all documents before it in the corpus.
    """
    target = folder.rstrip("/")
    reports = spark.read.parquet(f"{target}/reports.parquet")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    placed = reports.select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))
    kinds = {"doc_id": pa.int64(), "start": pa.int64(), "n_tokens": pa.int64(), "ids_crc32": pa.int64()} | ({} if digest_only else {"ids": pa.list_(pa.int32())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(target)
        for batch in batches:
            for name, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                with files.open_input_file(f"{root}/{name}") as source:
                    rows = []
                    for doc_id, ids in TokenFile(source).documents():
                        rows.append((doc_id, start, len(ids) // 4, zlib.crc32(ids)) + (() if digest_only else (np.frombuffer(ids, "<i4"),)))
                        start += len(ids) // 4
                        if len(rows) == 1000:
                            yield _batch(rows, kinds)
                            rows = []
                    yield _batch(rows, kinds)

    files = max(1, reports.count())
    return placed.repartition(files, "file").mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * (not digest_only))


def _batch(rows: list[tuple], kinds: dict[str, pa.DataType]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [[]] * len(kinds)
    return pa.record_batch([pa.array(c, type=k) for c, k in zip(columns, kinds.values(), strict=True)], names=list(kinds))


def token_file_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes all documents as token files and returns what they hold per document."""
    folder = new_run_dir(spark, "tokens")
    write_token_files(spark.read.parquet(f"{base_dir}/documents.parquet"), folder, tokenizer_file())
    return read_token_files(spark, folder, digest_only=True)
