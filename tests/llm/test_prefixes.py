"""The prefix tree of conversations against plain Python, on made-up turns."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from covewise.llm import prefixes
from covewise.llm.prefixes import prefix_tree


def plain(paths):
    members, below = defaultdict(list), defaultdict(set)
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
            if d:
                below[path[: d - 1]].add(path[:d])
    sums = {}
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        sums[node] = (sum(sums[b][0] for b in below[node]) or 1, (len(members[node]) - 1) * words + sum(sums[b][1] for b in below[node]))
    ends = lambda node: hashlib.sha256(",".join(map(str, sorted(c for c in members[node] if len(paths[c]) == len(node)))).encode()).hexdigest()
    return sorted((len(n), min(m), min(members[n[:-1]]) if n else -1, len(m), len(below[n]), *sums[n], ends(n)) for n, m in members.items())


def found(df):
    return sorted((r.depth, r.conv_id, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256)
                  for r in df.collect())


@pytest.mark.parametrize("ranges, ids", [(1, 50_000), (40, 3)])
def test_nodes_match_plain_counting(spark, monkeypatch, ranges, ids):
    monkeypatch.setattr(prefixes, "PIECE_IDS", ids)
    rng = random.Random(ranges)
    # made-up turns; one opening is very common, and many conversations are equal
    texts = ["hello there", "", "é \x0b x\x1cy", "a  b\tc", "how are you", None]
    paths = {}
    for c in rng.sample(range(-50, 5000), 700):
        path = [("user", "hello there"), ("assistant", "hi")] if c % 3 else []
        path += [(rng.choice(["user", None, ""]), rng.choice(texts)) for _ in range(rng.randint(0, 5))] if c % 7 else []
        paths[c] = path
    paths[6000] = [("user", str(k % 3)) for k in range(3000)]
    paths[6001] = paths[6000][:2900]
    rows = [(c, k if k else None, role, text, "x", 1) for c, path in paths.items() for k, (role, text) in enumerate(path)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows + [(None, 1, "user", "nobody", "x", 1)], "conv_id long, turn long, role string, text string, path string, node int")
    before = spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.shuffle.partitions", ranges)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = found(prefix_tree(df, spark.createDataFrame([(c,) for c in paths] + [(None,)], "conv_id long")))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before[0])
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before[1])
    assert got == plain({c: tuple((r or "", t or "") for r, t in path) for c, path in paths.items()})


def test_equal_turn_numbers_and_repeated_rows(spark):
    rows = [(1, 1, "user", "a"), (1, 1, "user", "b"), (2, 1, "user", "b"), (2, 1, "user", "a"), (3, 5, "user", "a"), (3, 5, "user", "a")]
    got = prefix_tree(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {(r.depth, r.conv_id, r.n_convs) for r in got if r.depth == 2} == {(2, 1, 2), (2, 3, 1)}


def test_no_conversations_have_no_nodes(spark):
    assert prefix_tree(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
