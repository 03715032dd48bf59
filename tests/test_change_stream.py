import json
import random
import tempfile

import pyarrow.parquet as pq

from covewise.operators import changes as ch
from covewise.plans import sync
from covewise.sources import tables as tb
from covewise.streaming import change_stream as cs
from tests.compare import rows_of


def _split_log(base_dir, folder, parts):
    """Write the log as several files cut at offset boundaries, in log order."""
    t = pq.read_table(f"{base_dir}/change_events.parquet")
    offsets = sorted(set(t.column("offset").to_pylist()))
    cuts = [offsets[len(offsets) * i // parts] for i in range(parts)] + [offsets[-1] + 1]
    import pyarrow.compute as pc

    files = []
    for i in range(parts):
        piece = t.filter(pc.and_(pc.greater_equal(t["offset"], cuts[i]), pc.less(t["offset"], cuts[i + 1])))
        path = f"{folder}/part-{i:03d}.parquet"
        files.append((path, piece))
    return files


def test_stream_restart_and_replay_equal_batch_apply(spark, base_dir):
    import os
    import time

    src = tempfile.mkdtemp(prefix="log-", dir="/tmp")
    root = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    first, second, third = _split_log(base_dir, src, 3)
    pieces = [second, third, first]  # files don't arrive in the order of the log
    t = tb.Tables(spark, base_dir)
    start = {f: getattr(t, f) for f in cs.FAMILIES}

    def run(n_files):
        for path, piece in pieces[:n_files]:
            if not os.path.exists(path):
                pq.write_table(piece, path)
                time.sleep(0.05)
        sink = cs.LandingSink(root, start)
        q = cs.run_change_stream(cs.read_change_stream(spark, src, max_files_per_trigger=1), sink,
                                 f"{root}/_checkpoint")
        q.awaitTermination()
        return sink

    sink = run(2)
    # a batch writes only the records that it names
    read = spark.read.parquet(pieces[1][0])
    named = ch.parse_envelopes(ch.with_routes(read, spark)).where("error_type is null and target_table is not null").select("target_table", "key_value").distinct().count()
    assert 0 < spark.read.parquet(f"{root}/updates/batch=1").count() <= named
    # a replayed read: the first part again, under a new file name
    pq.write_table(pieces[0][1], f"{src}/replay.parquet")
    sink = run(3)

    stored = sink.store_tables(spark)
    for family, landing in ch.LANDINGS.items():
        cols = [c for c in landing.schema.fieldNames() if c != "modifiedDate"]
        batch = sync.apply_family(spark, t.change_events, start[family], family)
        got = rows_of([r.asDict() for r in stored[family].select(*cols).collect()], cols)
        want = rows_of([r.asDict() for r in batch.select(*cols).collect()], cols)
        assert got == want
    # dead letters were appended as JSON lines
    dl = sink.dead_letter_store(spark)
    assert dl.count() > 0 and "error_type" in dl.columns
    # refused inserts are among them, once each, with the column that refused them
    refused = dl.where("error_type = 'refused_insert'")
    typed = [ch.typed_changes(ch.parse_envelopes(ch.with_routes(ch.distinct_messages(t.change_events), spark).where("target_table is not null")), x)
             for x in ch.LANDINGS.values()]
    assert refused.count() == sum(x.where("refused").count() for x in typed) > 0
    assert refused.where("refused_column is null").count() == 0


def test_counts_of_a_run_equal_those_of_the_log(spark, base_dir):
    t, root = tb.Tables(spark, base_dir), tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    sink = cs.LandingSink(root, {f: getattr(t, f) for f in cs.FAMILIES})
    cs.run_change_stream(cs.read_change_stream(spark, f"{base_dir}/change_events*.parquet"), sink, f"{root}/_checkpoint").awaitTermination()
    msgs = ch.with_routes(ch.distinct_messages(t.change_events), spark)
    want = ch.change_stats(msgs, ch.parse_envelopes(msgs.where("target_table is not null")))
    got = sink.change_counts(spark)
    assert sorted(map(tuple, got.select(*want.columns).collect())) == sorted(map(tuple, want.collect()))


def test_records_merge_the_same_in_any_order():
    rng = random.Random(7)
    for _ in range(300):
        log = [(rng.choice("ccruuud"), [k, 0], json.dumps({f: f"{k}{f}" for f in "abc" if rng.random() < 0.5}), 1) for k in range(rng.randint(1, 9))]
        row = None  # the plain rules, one message after the other
        for op, _, fields, _ in log:
            if op == "d":
                row = None
            elif row is not None or op in "cr":
                row = (row or {}) | json.loads(fields)
        shuffled = rng.sample(log * 2, len(log) * 2)
        record = cs.Record(None)
        for message in shuffled:
            record.merge(*message)
            record = cs.Record(record.stored())
        new = record.update()
        assert (json.loads(new["own"]) if new["created"] else None) == row


def test_parts_of_a_log_merge_to_what_each_record_amounts_to(spark):
    """Random messages made up for the test, read in three parts that overlap and come in any order."""
    rng, landing = random.Random(11), ch.LANDINGS["contract_headers"]
    kinds = {f: landing.schema[f].dataType.simpleString() for f in landing.fields}
    columns = ", ".join(["contractId string", "op string", "seq struct<offset: bigint, partition: int>", "refused boolean", *[f"`{f}` {k}" for f, k in kinds.items()]])
    names, rows, records = ("name", "phone", "email"), [], {}
    for offset in range(600):
        key, op = f"K{rng.randrange(60)}", rng.choice("ccruuud")
        fields = {f: f"{offset}{f}" for f in names if rng.random() < 0.5}
        rows.append((key, op, (offset, 0), False, *[fields.get(f) for f in kinds]))
        records.setdefault(key, cs.Record(None)).merge(op, [offset, 0], json.dumps(fields), 1)
    rng.shuffle(rows)
    parts = [rows[:250], rows[200:450], rows[400:]]
    updates = [ch.record_updates(spark.createDataFrame(p, columns), landing).selectExpr("*", f"timestamp_ntz '2024-01-0{i + 1}' AS loaded") for i, p in enumerate(parts)]
    merged = ch.merge_updates(updates[2].unionByName(updates[0]).unionByName(updates[1]), landing)
    none = spark.createDataFrame([], landing.schema)
    got = {r.contractId: {f: r[f] for f in names if r[f] is not None} for r in ch.lay_over(none, merged, landing).collect()}
    want = {k: json.loads(new["own"]) for k, new in ((k, r.update()) for k, r in records.items()) if new["created"]}
    assert got == want


def test_message_counts_read_the_outcomes_once(spark, tmp_path):
    # made-up outcomes for the test: offset 1 was read by two batches, topic z has no route
    rows = [("a", 0, 1, "c", None, "t"), ("a", 0, 1, "c", None, "t"), ("a", 0, 2, "x", "unknown_op", "t"), ("a", 0, 3, None, "empty_value", "t"),
            ("a", 0, 4, "d", None, "t"), ("z", 0, 1, "c", None, None), ("z", 0, 2, None, "malformed_json", None)]
    spark.createDataFrame(rows, "topic string, partition int, offset long, op string, error_type string, target_table string").write.parquet(f"{tmp_path}/outcomes")
    counts = cs.LandingSink(str(tmp_path), {}).change_counts(spark)
    assert sorted(map(tuple, counts.collect())) == [("a", 4, 1, 0, 1, 0, 2, 0), ("z", 2, 0, 0, 0, 0, 0, 2)]
    assert counts._jdf.queryExecution().optimizedPlan().toString().count("parquet") == 1
