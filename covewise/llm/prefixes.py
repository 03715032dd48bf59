"""The prefix tree of conversations: which openings they share, and what sharing saves.

A conversation is a path of turns. Paths are sorted and cut into ranges of about equal
size. Only an opening of a path at which two ranges meet can occur in more than one
range, so the tree of these paths, the skeleton, is small: it has one path per range. It
is sent to every task. A task reads its range in order, with only the current path's
nodes open, and finishes all nodes outside the skeleton by itself. For nodes of the
skeleton it hands in partial sums, which are added up; what then hangs together in the
skeleton is summed on the driver.

Conversations are told apart by 128-bit hashes of their turns. A missing role or text is
empty. Turns are ordered by ``turn``, missing ones first, and equal ones by a hash of
what is said. Rows without ``conv_id`` belong to no conversation. Repeated rows are
repeated turns. Further columns don't matter, and an empty table has no nodes. A
conversation is held in memory as 24 bytes a turn, and its texts however long are not.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covewise.session import ensure_checkpoint_dir, new_run_dir

WORD = r"[^\x20\x09-\x0D]+"
TURN_BYTES = 24  # 16 of the hash, 8 of the number of words
PIECE_IDS = 50_000
NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
# a finished node; or what a range knows of a skeleton node; or ids that end there
PART = NODE + ", node long, parent long, ids string"


def conversation_paths(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """``conv_id, path`` for every conversation; ``members`` may name some that have no turns."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    said = F.md5(F.concat_ws(":", F.length(role), role, text).cast("binary"))
    entry = F.concat(said, F.lpad(F.hex(F.regexp_count(text, F.lit(WORD)).cast("long")), 16, "0"))
    paths = turns.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long"), F.struct("turn", entry.alias("entry")).alias("at")).groupBy(
        "conv_id").agg(F.unhex(F.array_join(F.sort_array(F.collect_list("at"))["entry"], "")).alias("path"))
    if members is not None:
        named = members.select(F.col("conv_id").cast("long")).where(F.col("conv_id").isNotNull()).distinct()
        paths = named.join(paths, "conv_id", "full")
    return paths.select("conv_id", F.coalesce("path", F.lit(b"")).alias("path"))


class Skeleton:
    """The tree of the paths at which ranges meet; its nodes are numbered from the root, parents first."""

    def __init__(self, paths: list[bytes]):
        self.below: dict[tuple[int, bytes], int] = {}
        self.parent, self.depth, self.words = [-1], [0], [0]
        for path in paths:
            node = 0
            for at in range(0, len(path), TURN_BYTES):
                turn = path[at : at + TURN_BYTES]
                if (node, turn) not in self.below:
                    self.below[node, turn] = len(self.parent)
                    self.parent.append(node)
                    self.depth.append(self.depth[node] + 1)
                    self.words.append(words_of(turn))
                node = self.below[node, turn]


def words_of(turn: bytes) -> int:
    return int.from_bytes(turn[16:], "big")


class Node:
    """An open node: what its members have shown so far."""

    __slots__ = ("children", "conv_id", "ends", "ids", "leaves", "n_children", "n_convs", "number", "saved", "words")

    def __init__(self, number: int | None, words: int):
        self.number, self.words = number, words  # number in the skeleton
        self.conv_id, self.n_convs, self.n_children, self.leaves, self.saved = None, 0, 0, 0, 0
        self.ends, self.ids, self.children = None, [], []


class RangeWalk:
    """Reads the sorted paths of one range; ``rows`` collects rows of PART."""

    def __init__(self, skeleton: Skeleton):
        self.skeleton, self.open, self.path, self.rows = skeleton, [Node(0, 0)], b"", []

    def add(self, conv_id: int, path: bytes) -> None:
        shared = 0
        while shared < len(path) and path[shared : shared + TURN_BYTES] == self.path[shared : shared + TURN_BYTES]:
            shared += TURN_BYTES
        while (len(self.open) - 1) * TURN_BYTES > shared:
            self.close()
        for at in range(shared, len(path), TURN_BYTES):
            turn, above = path[at : at + TURN_BYTES], self.open[-1].number
            self.open.append(Node(None if above is None else self.skeleton.below.get((above, turn)), words_of(turn)))
        self.path, node = path, self.open[-1]
        node.n_convs += 1
        node.conv_id = conv_id if node.conv_id is None else min(node.conv_id, conv_id)
        node.ids.append(conv_id)
        if len(node.ids) == PIECE_IDS:
            self.hand_in_ids(node)

    def hand_in_ids(self, node: Node) -> None:
        if not node.ids:
            return
        text = ",".join(map(str, node.ids))
        if node.number is not None:
            self.rows.append((node.ids[0], *[None] * 7, node.number, None, text))
        elif node.ends:
            node.ends.update(b"," + text.encode())
        else:
            node.ends = hashlib.sha256(text.encode())
        node.ids = []

    def close(self) -> None:
        node, depth = self.open.pop(), len(self.open)
        self.hand_in_ids(node)
        above = self.open[-1] if self.open else None
        if above:
            above.n_convs += node.n_convs
            above.conv_id = node.conv_id if above.conv_id is None else min(above.conv_id, node.conv_id)
        sums = (node.n_convs, node.n_children, node.leaves, node.saved)
        if node.number is not None:
            self.rows.append((node.conv_id, depth, None, *sums, None, node.number, None, None))
            return
        leaves, saved = node.leaves or 1, node.saved + (node.n_convs - 1) * node.words
        self.rows += [(*child[:2], node.conv_id, *child[3:]) for child in node.children]
        row = (node.conv_id, depth, None, node.n_convs, node.n_children, leaves, saved, (node.ends or hashlib.sha256()).hexdigest(), None, above.number, None)
        (self.rows if above.number is not None else above.children).append(row)
        above.n_children += 1
        above.leaves += leaves
        above.saved += saved


def _batch(rows: list[tuple], kinds: str) -> pa.RecordBatch:
    names = [c.split() for c in kinds.split(", ")]
    columns = list(zip(*rows, strict=True)) or [[]] * len(names)
    return pa.record_batch([pa.array(c, pa.string() if kind == "string" else pa.int64()) for c, (_, kind) in zip(columns, names, strict=True)],
                           names=[name for name, _ in names])


def _walk_ranges(ranges: DataFrame, skeleton: Skeleton) -> DataFrame:
    shared = ranges.sparkSession.sparkContext.broadcast(skeleton)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        walk, conv_id = RangeWalk(shared.value), None
        for batch in batches:
            for conv_id, path in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                walk.add(conv_id, path.as_py())
                if len(walk.rows) >= 10_000:
                    yield _batch(walk.rows, PART)
                    walk.rows = []
        while conv_id is not None and walk.open:
            walk.close()
        yield _batch(walk.rows, PART)

    return ranges.select("conv_id", "path").mapInArrow(run, PART)


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the joined ids of each node; pieces arrive sorted by node and first id."""
    last, ends = None, None
    for batch in batches:
        for node, ids in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            if node == last:
                ends.update(b"," + ids.as_py().encode())
                continue
            if ends:
                yield _batch([(last, ends.hexdigest())], "node long, ends_sha256 string")
            last, ends = node, hashlib.sha256(ids.as_py().encode())
    yield _batch([(last, ends.hexdigest())] if ends else [], "node long, ends_sha256 string")


def _skeleton_rows(parts: DataFrame, skeleton: Skeleton) -> list[tuple]:
    """Rows of NODE for the skeleton, by node number."""
    partial = parts.where(F.col("node").isNotNull() & F.col("ids").isNull())
    sums = {r.node: r for r in partial.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]).collect()}
    pieces = parts.where(F.col("ids").isNotNull()).select("node", "ids", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id")
    ends = {r.node: r.ends_sha256 for r in pieces.select("node", "ids").mapInArrow(_hash_ids, "node long, ends_sha256 string").collect()}
    count = len(skeleton.parent) if sums else 0
    children, leaves, saved = ([sums[k][c] for k in range(count)] for c in ("n_children", "n_leaves", "saved_tokens"))
    for k in range(count - 1, -1, -1):  # children come after their parents
        leaves[k] = leaves[k] or 1
        saved[k] += (sums[k].n_convs - 1) * skeleton.words[k]
        if k:
            above = skeleton.parent[k]
            children[above] += 1
            leaves[above] += leaves[k]
            saved[above] += saved[k]
    none = hashlib.sha256().hexdigest()
    return [(sums[k].conv_id, skeleton.depth[k], sums[skeleton.parent[k]].conv_id if k else None, sums[k].n_convs, children[k], leaves[k], saved[k],
             ends.get(k, none)) for k in range(count)]


def prefix_tree(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """A row of NODE for every opening that conversations start with, the empty one included.

    ``turns`` has ``conv_id, turn, role, text``; ``members`` may name further conversations,
    which have no turns. A node is known by its depth and its smallest member. ``saved_tokens``
    are the words that need not be read again below a node if shared turns are kept, and
    ``ends_sha256`` is the hash of the ids of conversations that end there.
    """
    spark = turns.sparkSession
    ensure_checkpoint_dir(spark)
    # a path that many conversations share may run over several ranges, as ids are part of the order
    ranges = conversation_paths(turns, members).repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").checkpoint()
    first = ranges.withColumn("range", F.spark_partition_id()).groupBy("range").agg(F.min("path").alias("path")).collect()
    skeleton = Skeleton(sorted(bytes(r.path) for r in first)[1:])
    path = f"{new_run_dir(spark, 'prefixes')}/parts.parquet"
    _walk_ranges(ranges, skeleton).write.parquet(path)
    parts = spark.read.parquet(path)
    names = [c.split()[0] for c in NODE.split(", ")]
    rows = _skeleton_rows(parts, skeleton)
    tops = F.broadcast(spark.createDataFrame([(k, r[0]) for k, r in enumerate(rows)], "parent long, top long"))
    finished = parts.where(F.col("node").isNull()).join(tops, "parent", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "top"))
    return finished.select(*names).unionByName(spark.createDataFrame(rows, NODE))
