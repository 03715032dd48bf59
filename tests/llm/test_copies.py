"""Near-duplicates, benchmark leaks and shards against brute force on made-up texts."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import xxhash

from covewise.llm import simhash
from covewise.llm.kdtree import shard_by_tree
from covewise.llm.leaks import drop_leaking_documents, find_leaks
from covewise.llm.simhash import chained, groups_in_file, keep_first_of_each_group, near_duplicates


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + 3]).encode(), 42) for k in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(bits, distance):
    """Smallest id of each group of linked fingerprints, by search from every node."""
    out, ids = {}, sorted(bits)
    for i in ids:
        if i not in out:
            todo = [i]
            while todo:
                a = todo.pop()
                if a not in out:
                    out[a] = i
                    todo += [b for b in ids if b not in out and (bits[a] ^ bits[b]).bit_count() <= distance]
    return out


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdeÉ") for _ in range(4))
    rows = [(0, None), (1, ""), (2, " \n"), (3, "One"), (4, "one")]
    for _ in range(25):
        base = [word() for _ in range(rng.randint(1, 300))]
        for _ in range(rng.randint(1, 8)):
            copy = list(base)
            copy[rng.randrange(len(copy))] = word()
            rows.append((len(rows), " ".join(copy)))
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, file string").repartition(4)
    bits = {i: plain_fingerprint(t) for i, t in rows}
    want = components(bits, 3)
    got = near_duplicates(df).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {i: (f"{b:016x}", want[i]) for i, b in bits.items()}
    assert sorted(r.doc_id for r in keep_first_of_each_group(df).collect()) == sorted(set(want.values()))
    assert near_duplicates(df.limit(0)).count() == 0


def test_rows_that_share_an_id_are_judged_by_their_own_text(spark):
    long, other = " ".join(f"w{k}" for k in range(60)), " ".join(f"v{k}" for k in range(60))
    rows = [(3, long, 1), (5, long, 2), (5, other, 3), (None, long, 4), (7, None, 5), (8, "", 6)]
    df = spark.createDataFrame(rows, "doc_id long, text string, _id int")
    kept = keep_first_of_each_group(df)
    assert kept.columns == df.columns and sorted(r[2] for r in kept.collect()) == [1, 3, 4, 5]


def test_large_files_lose_no_link(monkeypatch):
    monkeypatch.setattr(simhash, "PAIRWISE", 20)
    rng = random.Random(9)
    base = rng.getrandbits(64)
    bits = sorted({base ^ sum(1 << b for b in rng.sample(range(24), rng.randint(0, 7))) for _ in range(300)})
    want = components(dict(enumerate(bits)), 3)
    assert groups_in_file(np.array(bits, dtype=np.uint64), 3).tolist() == [want[i] for i in range(len(bits))]


def test_every_close_pair_has_a_chain():
    rng = random.Random(3)
    close = np.array([sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3))) for _ in range(3000)], dtype=np.uint64)
    assert chained(close, 3).all()
    assert not chained(np.array([2**64 - 1], dtype=np.uint64), 3, 1).any()


def test_leaks(spark):
    rng = random.Random(2)
    text = lambda n: " ".join(rng.choice(["ba", "de", "fi", "go", "hu"]) + str(rng.randrange(40)) for _ in range(n))
    items = [(k, text(rng.randint(12, 60))) for k in range(12)] + [(50, None), (51, ""), (52, "only four words here")]
    cut = items[3][1].split()
    changed = " ".join([*cut[: len(cut) // 2], "other", *cut[len(cut) // 2 + 1 :]])  # one word of the middle is another
    rows = [(1, f"{text(30)}\n{items[0][1].upper()}  {text(400)}"), (2, items[1][1]), (3, text(500)), (4, None), (5, ""), (6, f"{text(9)} {items[2][1]} {items[4][1]}"),
            (7, " ".join(items[5][1].split()[:6]) + " " + text(50)), (8, f"{text(3)} {changed} {text(5)}"), (1, f"{text(30)} {items[0][1]}")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, item_id int")
    bench = spark.createDataFrame(items + items[:2], "item_id long, text string")
    shingles = len(cut) - 4
    want = {(1, 0), (2, 1), (6, 2), (6, 4)} | ({(8, 3)} if (shingles - 5) / (shingles + 5) >= 0.8 else set())
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, bench).collect()} == want
    kept = drop_leaking_documents(docs, bench)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, _ in rows} - {i for i, _ in want}
    assert find_leaks(docs.limit(0), bench).count() == 0 and find_leaks(docs, bench.limit(0)).count() == 0


def best_windows(docs, items):
    """Similarity of the best window of each document and item that reach 0.8, by trying every window."""
    cut = lambda t: [tuple(t.split()[k : k + 5]) for k in range(len(t.split()) - 4)]
    out = {}
    for j, item in items:
        want = Counter(cut(item))
        for i, text in docs:
            all_of = cut(text)
            for k in range(max(1, len(all_of) - want.total() + 1)):
                window = Counter(all_of[k : k + want.total()])
                share = (window & want).total() / (window | want).total()
                if share >= max(0.8, out.get((i, j), 0)):
                    out[i, j] = share
    return out


def test_leaks_are_found_in_any_order_of_their_parts(spark):
    rng = random.Random(12)
    text = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    items, docs = [], []
    for k in range(12):
        item = text(rng.randint(45, 60))
        half, quarter = len(item) // 2, len(item) // 4
        items.append((k, " ".join(item)))
        for parts in (item[half:] + item[:half], item[quarter:] + item[:quarter], item[half:] + item):
            docs.append((len(docs), " ".join(text(rng.randint(0, 30)) + parts + text(rng.randint(0, 30)))))
    a, b, c = text(12), text(15), text(15)  # a repeated part: the passage starts within a longer run of known shingles
    items += [(20, " ".join(a + b + a + c)), (21, " ".join(text(3) * 12))]
    docs += [(100, " ".join(b + a + b + a + c)), (101, " ".join(items[-1][1].split()[1:] * 3)), (102, " ".join(a + b + a + c[:-4]))]
    want = best_windows(docs, items)
    assert len(want) > 30
    got = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id): round(r.similarity, 9) for r in got} == {k: round(v, 9) for k, v in want.items()}


def test_no_leak_at_the_threshold_is_missed(spark):
    rng = random.Random(21)
    items, docs = [], []
    for k in range(800):
        words = [f"w{rng.randrange(10**6)}" for _ in range(40)]
        items.append((k, " ".join(words)))
        words[3] = "other"  # 4 of 36 shingles differ: 32 of 40 are shared
        docs.append((k, " ".join(words)))
    got = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.similarity) for r in got) == [(k, k, 0.8) for k in range(800)]


def test_documents_without_an_id_are_judged_by_their_own_text(spark):
    rng = random.Random(5)
    text = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    item = text(30)
    rows = [(None, f"{text(9)} {item}", 1), (None, text(50), 2), (None, item, 3), (None, None, 4), (0, text(50), 5), (7, item, 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, unnamed int")
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert sorted((r.doc_id or 0, r.item_id, r.first_word) for r in find_leaks(docs, bench).collect()) == [(0, 1, 0), (0, 1, 9), (7, 1, 0)]
    kept = drop_leaking_documents(docs, bench)
    assert kept.columns == docs.columns and sorted(r[2] for r in kept.collect()) == [2, 4, 5]


def test_shards_have_equal_bytes_and_keep_copies_together(spark):
    rng = random.Random(7)
    texts = ["w" * rng.randint(0, 400) + rng.choice(["é", "\n", "x\ny"]) * rng.randint(0, 9) for _ in range(3000)]
    texts += [None, ""] + ["copied text"] * 12 + ["a hot text " * 9] * 2500
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, shard int").repartition(5)
    got = shard_by_tree(df, shards=6, tolerance=0.002).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in got} == {i: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in enumerate(texts)}
    held, slots = Counter(), defaultdict(list)
    for r in got:
        held[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert sorted(held) == list(range(6)) and max(held.values()) < 1.02 * min(held.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len({r.shard for r in got if texts[r.doc_id] == "copied text"}) == 1
    assert shard_by_tree(df.limit(0), shards=6).count() == 0 and shard_by_tree(df, target_bytes=10**9).select("shard").distinct().count() == 1


def test_cuts_fall_beside_copies(spark):
    rng = random.Random(6)
    texts = ["".join(rng.choice("ab \n") for _ in range(rng.randint(20, 60))) for _ in range(150)]
    df = spark.createDataFrame([(i, texts[i % 150]) for i in range(600)], "doc_id long, text string")
    held = {}
    for r in shard_by_tree(df, shards=4, tolerance=0.0001).collect():
        held.setdefault(texts[r.doc_id % 150], set()).add(r.shard)
    assert all(len(shards) == 1 for shards in held.values())
