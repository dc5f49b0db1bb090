import datetime as dt
import os

from pyspark.sql import functions as F

from tessera.operators.windows import pane_counts, sliding_from_panes
from tessera.operators.words import tokenize
from tessera.sinks.files import read_batch_table
from tessera.sources.streams import MESSAGE_SCHEMA, replay_stream
from tessera.sources.tables import register_stored_table
from tessera.streaming.routed import final_routed_counts, start_routed_sql
from tessera.streaming.sinks import ParquetBatchSink
from tessera.streaming.word_counts import (
    interval_word_counts,
    start_batch_word_count,
    start_pane_word_count,
    start_sliding_word_count_watermark,
    summed_interval_counts,
)
from tests.helpers import rows

BOUNDED = {"availableNow": True}


def _ts(sec):
    return dt.datetime.fromtimestamp(sec, dt.timezone.utc)


def _messages(spark, items, key=None):
    """items: (epoch second, value) or (epoch second, key, value)."""
    data = []
    for i, item in enumerate(items):
        if len(item) == 2:
            sec, value = item
            k = key
        else:
            sec, k, value = item
        data.append(("t", 0, i, k, value, _ts(sec)))
    return spark.createDataFrame(data, MESSAGE_SCHEMA)


def _drop(df, folder, name):
    df.coalesce(1).write.parquet(os.path.join(folder, name))


def _stage(spark, folder, chunks):
    """Write each chunk of messages as one file of a stream folder."""
    os.makedirs(folder, exist_ok=True)
    for i, chunk in enumerate(chunks):
        tmp = f"{folder}-w{i}"
        _drop(chunk, tmp, "x")
        part = [f for f in os.listdir(f"{tmp}/x") if f.endswith(".parquet")][0]
        os.link(f"{tmp}/x/{part}", f"{folder}/part-{i:04d}.parquet")


# Made-up text lines for the test, with repeated, late and odd rows.
TEXT = [(1, "a b"), (1, "a  b"), (3, ""), (4, "   "), (5, None), (0, "late a"), (7, "b\tc"), (9, "a"), (2, "a b"),
        (11, "x y"), (12, "x"), (1, "again")]


def test_batch_word_count_restarts_exactly_once(spark, scratch):
    src = f"{scratch}/src"
    msgs = _messages(spark, TEXT)
    parts = [msgs.filter(F.col("msg_offset").between(a, b)) for a, b in [(0, 3), (4, 6), (7, 9), (10, 11)]]
    _stage(spark, src, parts[:2])
    sink, cp = ParquetBatchSink(f"{scratch}/out"), f"{scratch}/cp"

    def run():
        q = start_batch_word_count(replay_stream(spark, src, max_files_per_trigger=1), sink, cp,
                                   interval_seconds=2, preview_rows=None, trigger=BOUNDED)
        q.awaitTermination()

    run()
    assert read_batch_table(spark, sink.path).select("batch_id").distinct().count() == 2
    _stage(spark, src + "2", parts[2:])
    for f in os.listdir(src + "2"):
        os.link(f"{src}2/{f}", f"{src}/z-{f}")
    run()
    run()
    written = read_batch_table(spark, sink.path)
    assert written.select("batch_id").distinct().count() == 4
    assert rows(summed_interval_counts(written)) == rows(interval_word_counts(msgs, 2))


def test_sliding_panes_restart(spark, scratch):
    src = f"{scratch}/src"
    msgs = _messages(spark, [(s, w) for s, w in [(1, "a"), (2, "a"), (3, "b"), (11, "a"), (21, "c"), (31, "c"),
                                                  (41, "c"), (2, "late")]])
    _stage(spark, src, [msgs.filter("msg_offset < 4")])
    sink, cp = ParquetBatchSink(f"{scratch}/panes"), f"{scratch}/cp"

    def run():
        start_pane_word_count(replay_stream(spark, src), sink, cp, trigger=BOUNDED).awaitTermination()

    run()
    _stage(spark, src + "2", [msgs.filter("msg_offset >= 4")])
    os.link(f"{src}2/part-0000.parquet", f"{src}/part-0001.parquet")
    run()
    panes = read_batch_table(spark, sink.path)
    words = tokenize(msgs, keep=("ts",), with_pos=False)
    want = sliding_from_panes(pane_counts(words, ["word"], 10), ["word"], 30, 10)
    assert rows(sliding_from_panes(panes, ["word"], 30, 10)) == rows(want)
    late = {r.window_end.second: r.number for r in sliding_from_panes(panes, ["word"], 30, 10)
            .filter("word = 'late'").collect()}
    assert late == {10: 1, 20: 1, 30: 1}


def test_routed_sql_per_interval(spark, scratch):
    src = f"{scratch}/src"
    items = [(1, "tb1", "1,a"), (2, "tb1", "2,b"), (3, "TB1", "3,c"), (4, "other", "4,d"), (5, None, "5,e"),
             (12, "tb2", "x,y"), (13, "tb2", "7,z"), (14, "tb2", None), (35, "zzz", "1,q")]
    _stage(spark, src, [_messages(spark, items)])
    tmp_path = f"{scratch}/tmp_table"
    spark.createDataFrame([(1, "a"), (2, None)], "id int, word string").write.parquet(tmp_path)
    register_stored_table(spark, "tmp_routed_test", tmp_path)
    sink = ParquetBatchSink(f"{scratch}/totals")
    quarantine = ParquetBatchSink(f"{scratch}/rejects")
    q = start_routed_sql(replay_stream(spark, src), sink, f"{scratch}/cp", stored_table="tmp_routed_test",
                         quarantine=quarantine, trigger=BOUNDED)
    q.awaitTermination()
    got = {(r.batch_start.second, r.tb): r.total for r in final_routed_counts(
        read_batch_table(spark, sink.path), "tmp_routed_test").collect()}
    assert got == {(0, "tb1"): 2, (0, "tb2"): 0, (0, "tmp_routed_test"): 2,
                   (10, "tb1"): 0, (10, "tb2"): 1, (10, "tmp_routed_test"): 2,
                   (30, "tb1"): 0, (30, "tb2"): 0, (30, "tmp_routed_test"): 2}
    assert read_batch_table(spark, quarantine.path).count() == 2


def test_watermark_emits_closed_windows_only(spark, scratch):
    src = f"{scratch}/src"
    first = _messages(spark, [(1, "a"), (2, "a"), (3, "b"), (11, "a"), (21, "c"), (31, "c"), (41, "c")])
    _stage(spark, src, [first])
    out, cp = f"{scratch}/win", f"{scratch}/cp"

    def run():
        start_sliding_word_count_watermark(replay_stream(spark, src), out, cp, delay="0 seconds",
                                           window="30 seconds", trigger=BOUNDED).awaitTermination()

    run()
    late = _messages(spark, [(2, "late")])
    _stage(spark, src + "2", [late])
    os.link(f"{src}2/part-0000.parquet", f"{src}/part-0001.parquet")
    run()
    got = {}
    for r in spark.read.parquet(out).collect():
        got.setdefault(r.window_end.second, {})[r.word] = r.number
    assert got == {10: {"a": 2, "b": 1}, 20: {"a": 3, "b": 1}, 30: {"a": 3, "b": 1, "c": 1}, 40: {"a": 1, "c": 2}}


def test_watermark_state_holds_panes_and_no_windows(spark, scratch):
    _stage(spark, f"{scratch}/src", [_messages(spark, [(1000, "a"), (1001, "a"), (5000, "b")])])
    query = start_sliding_word_count_watermark(replay_stream(spark, f"{scratch}/src"), f"{scratch}/win", f"{scratch}/cp",
                                               delay="1 minute", trigger=BOUNDED)
    query.awaitTermination()
    assert len(query.lastProgress["stateOperators"]) == 1
    got = read_batch_table(spark, f"{scratch}/win")
    assert rows(got.select("word", "number").distinct()) == [("a", 2)] and got.count() == 60


def test_heartbeat_reports_empty_intervals(spark, scratch):
    import time

    from tessera.sources.streams import heartbeat_stream

    tmp_path = f"{scratch}/tmp_table"
    spark.createDataFrame([(1, "a")], "id int, word string").write.parquet(tmp_path)
    register_stored_table(spark, "tmp_heartbeat_test", tmp_path)
    sink = ParquetBatchSink(f"{scratch}/totals")
    q = start_routed_sql(heartbeat_stream(spark), sink, f"{scratch}/cp", stored_table="tmp_heartbeat_test",
                         interval_seconds=1, partitions=None, trigger={"processingTime": "1 second"})
    try:
        deadline = time.time() + 60
        while time.time() < deadline and len(q.recentProgress) < 3:
            time.sleep(0.5)
    finally:
        q.stop()
    got = final_routed_counts(read_batch_table(spark, sink.path), "tmp_heartbeat_test")
    labels = {r.tb: r.total for r in got.collect() if r.tb != "tmp_heartbeat_test"}
    assert labels == {"tb1": 0, "tb2": 0}
    assert got.filter("tb = 'tmp_heartbeat_test'").select("total").distinct().first()[0] == 1


def test_live_keep_zeros_matches_bounded_form(spark, scratch):
    from tessera.operators.windows import keep_zero_windows
    from tessera.streaming.keep_zeros import start_keep_zeros_word_count

    src = f"{scratch}/src"
    events = [(1, "a"), (2, "a"), (3, "b"), (11, "a"), (21, "c"), (31, "c"), (41, "c")]
    msgs = _messages(spark, events)
    # A keyless, valueless message far ahead moves the watermark past the last window.
    sentinel = _messages(spark, [(100, None)])
    _stage(spark, src, [msgs.filter("msg_offset < 4")])
    out, cp = f"{scratch}/zeros", f"{scratch}/cp"

    def run():
        start_keep_zeros_word_count(replay_stream(spark, src), out, cp, delay="0 seconds", window_seconds=30,
                                    trigger=BOUNDED).awaitTermination()

    run()
    _stage(spark, src + "2", [msgs.filter("msg_offset >= 4").union(sentinel)])
    os.link(f"{src}2/part-0000.parquet", f"{src}/part-0001.parquet")
    run()
    got = {(r.window_end.second + 60 * r.window_end.minute, r.word): r.number
           for r in spark.read.parquet(out).collect()}
    words = tokenize(msgs, keep=("ts",), with_pos=False)
    want = {(r.window_end.second + 60 * r.window_end.minute, r.word): r.number
            for r in keep_zero_windows(pane_counts(words, ["word"], 10), ["word"], 30, 10).collect()}
    assert {k: v for k, v in got.items() if k[0] <= 70} == want
    assert all(v == 0 for k, v in got.items() if k[0] > 70)
    assert max(k[0] for k in got) == 100


def test_emitted_windows_track_late_rows_across_batches(spark, scratch):
    from tessera.streaming.word_counts import latest_windows, pane_table

    src = f"{scratch}/src"
    msgs = _messages(spark, [(1, "a"), (2, "a"), (3, "b"), (11, "a"), (21, "c"), (31, "c"), (41, "c"),
                             (2, "a"), (45, "b")])
    _stage(spark, src, [msgs.filter("msg_offset < 5"), msgs.filter("msg_offset between 5 and 6"),
                        msgs.filter("msg_offset >= 7")])
    panes, windows = pane_table(f"{scratch}/panes", merge_every=2), ParquetBatchSink(f"{scratch}/windows")
    start_pane_word_count(replay_stream(spark, src, max_files_per_trigger=1), panes, f"{scratch}/cp",
                          trigger=BOUNDED, windows=windows,
                          window_seconds=30).awaitTermination()
    emitted = read_batch_table(spark, windows.path)
    assert emitted.select("batch_id").distinct().count() == 3
    words = tokenize(msgs, keep=("ts",), with_pos=False)
    want = sliding_from_panes(pane_counts(words, ["word"], 10), ["word"], 30, 10)
    assert rows(latest_windows(emitted)) == rows(want)
    # The late "a" at second 2 (third batch) re-emits windows 10..30 with the full count.
    late = {r.window_end.second: r.number for r in emitted.filter("batch_id = 2 AND word = 'a'").collect()}
    assert late == {10: 3, 20: 4, 30: 4}


def test_latest_windows_need_one_row_a_stretch(spark, scratch):
    from tessera.streaming.word_counts import latest_windows, pane_table

    _stage(spark, f"{scratch}/src", [_messages(spark, [(1, "a"), (2, "a b")]), _messages(spark, [(305, "a")])])
    windows = ParquetBatchSink(f"{scratch}/windows")
    start_pane_word_count(replay_stream(spark, f"{scratch}/src", max_files_per_trigger=1), pane_table(f"{scratch}/panes"),
                          f"{scratch}/cp", trigger=BOUNDED, windows=windows).awaitTermination()
    emitted = read_batch_table(spark, windows.path)
    heads = emitted.where("stretch IS NOT NULL")
    assert emitted.count() == 180 and heads.count() == 4
    assert rows(latest_windows(heads)) == rows(latest_windows(emitted)) and latest_windows(heads).count() == 150


def test_rebalanced_word_count_gives_the_same_counts(spark, scratch):
    src = f"{scratch}/src"
    msgs = _messages(spark, TEXT)
    _stage(spark, src, [msgs])
    sink = ParquetBatchSink(f"{scratch}/out")
    start_batch_word_count(replay_stream(spark, src), sink, f"{scratch}/cp", interval_seconds=2, preview_rows=None,
                           trigger=BOUNDED, partitions=5).awaitTermination()
    assert rows(summed_interval_counts(read_batch_table(spark, sink.path))) == rows(interval_word_counts(msgs, 2))


def test_route_panes_stream_matches_direct_computation(spark, scratch):
    from tessera.operators.messages import parse_records, route_by_key
    from tessera.streaming.routed import start_route_panes

    src = f"{scratch}/src"
    items = [(1, "tb1", "1,a"), (2, "tb2", "x,y"), (5, "tb2", "b"), (14, "tb1", "3,c"), (33, "tb1", None),
             (650, "tb2", "4,d"), (3, "tb1", "5,e")]
    msgs = _messages(spark, items)
    _stage(spark, src, [msgs.filter("msg_offset < 4"), msgs.filter("msg_offset >= 4")])
    panes = ParquetBatchSink(f"{scratch}/panes")
    start_route_panes(replay_stream(spark, src, max_files_per_trigger=1), panes, f"{scratch}/cp",
                      quarantine=ParquetBatchSink(f"{scratch}/rejects"), trigger=BOUNDED).awaitTermination()
    streamed = sliding_from_panes(read_batch_table(spark, panes.path), ["tb"], 600, 10, count_col="total")
    records = parse_records(route_by_key(msgs, extra=("ts",)), ident=("route", "ts")).withColumnRenamed("route", "tb")
    direct = sliding_from_panes(pane_counts(records, ["tb"], 10, count_col="total"), ["tb"], 600, 10, count_col="total")
    assert rows(streamed) == rows(direct)
    assert read_batch_table(spark, f"{scratch}/rejects").count() == 2


def test_replay_reads_a_single_table_file_or_a_folder(spark, scratch):
    msgs = _messages(spark, TEXT)
    _stage(spark, f"{scratch}/folder", [msgs.filter("msg_offset < 6"), msgs.filter("msg_offset >= 6")])
    single = f"{scratch}/folder/part-0000.parquet"
    for path, expected in [(single, 6), (f"{scratch}/folder", len(TEXT))]:
        out = f"{scratch}/out-{expected}"
        q = replay_stream(spark, path).writeStream.format("parquet").option("path", out) \
            .option("checkpointLocation", out + "-cp").trigger(availableNow=True).start()
        q.awaitTermination()
        assert spark.read.parquet(out).count() == expected
