import datetime as dt
import tempfile
import time

from covewise.sources.tables import CHANGE_EVENTS
from covewise.streaming import change_stream as cs
from covewise.streaming import counts as sc


def test_late_messages_and_replays_count_once_in_their_own_hour(spark):
    src = tempfile.mkdtemp(prefix="counts-src-", dir="/tmp")
    root = tempfile.mkdtemp(prefix="counts-", dir="/tmp")
    utc = dt.timezone.utc
    t0 = dt.datetime(2024, 7, 10, 12, 30, tzinfo=utc)
    # made-up messages: two on time, one arriving later but stamped three days earlier,
    # and a replay of the first message in the later batch
    first = [("source.source.insuranceClaim", 0, 1, t0, None, "{}"),
             ("source.source.insuranceClaim", 0, 2, t0 + dt.timedelta(minutes=10), None, "{}")]
    second = [("source.source.insuranceClaim", 0, 3, t0 - dt.timedelta(days=3) + dt.timedelta(minutes=5), None, "{}"),
              first[0]]
    spark.createDataFrame(first, CHANGE_EVENTS).coalesce(1).write.parquet(f"{src}/a")
    time.sleep(1.1)
    spark.createDataFrame(second, CHANGE_EVENTS).coalesce(1).write.parquet(f"{src}/b")
    stream = cs.read_change_stream(spark, f"{src}/*", max_files_per_trigger=1)
    sink = sc.WindowCountSink(root)
    sc.run_counts(stream, sink, f"{root}/_checkpoint").awaitTermination()
    got = {(r.topic, r.window_start.replace(tzinfo=None)): r.messages for r in sink.result(spark).collect()}
    assert got == {
        ("source.source.insuranceClaim", dt.datetime(2024, 7, 10, 12, 0)): 2,
        ("source.source.insuranceClaim", dt.datetime(2024, 7, 7, 12, 0)): 1,
    }
