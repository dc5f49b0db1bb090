"""Stored stream tables: merged batches, trending words, count stretches and tables by message key."""

import datetime as dt
from collections import Counter

import duckdb
import pytest

from tessera.operators.windows import keep_zero_windows, pane_counts, rising_most, window_stretches
from tessera.plans import messages, restarts, streams
from tessera.sinks.files import read_batch_table
from tessera.sources.streams import MESSAGE_SCHEMA, replay_stream
from tessera.streaming.history import HistoryTable
from tessera.streaming.keyed_tables import KeyedTables, start_keyed_tables
from tessera.streaming.sinks import ParquetBatchSink
from tessera.streaming.word_counts import latest_trends, pane_table, start_trending_words
from tests.helpers import assert_same_rows, rows

BOUNDED = {"availableNow": True}


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def _table(scratch, **options):
    return HistoryTable(f"{scratch}/history", "hour", "n bigint", merge_every=3, **options)


def _opened(df):
    return {x.rpartition("/history/")[2].rpartition("/")[0] for x in df.inputFiles()}


def test_batches_merge_and_replays_replace_only_themselves(spark, scratch):
    table = _table(scratch)
    for batch in range(8):
        df = spark.createDataFrame([(batch * 10 + hour, hour) for hour in range(4)], "n bigint, hour bigint")
        table(df, batch)
        if batch in (0, 3, 6):  # a replay, also of the batch that merges the group before it
            table(df, batch)
        earlier = [tuple(r) for r in table.before(spark, batch, [0, 1, 2, 3]).collect()]
        assert sorted(earlier) == [(b * 10 + h, h) for b in range(batch) for h in range(4)]
        assert table.read(spark).count() == 4 * (batch + 1)
    near = table.before(spark, 8, [2])
    assert _opened(near) == {"merged/hour=2/group=0", "merged/hour=2/group=1", "recent/group=2/batch_id=6/hour=2",
                             "recent/group=2/batch_id=7/hour=2"}
    assert table.read(spark, [99]).count() == 0


def _messages(spark, items, key=None):
    at = lambda second: dt.datetime.fromtimestamp(second, dt.timezone.utc)
    return spark.createDataFrame([("t", 0, k, key, word, at(second)) for k, (second, word) in enumerate(items)], MESSAGE_SCHEMA)


def test_stretches_list_every_window_of_every_word(spark):
    items = [(1, "a"), (12, "a"), (13, "a"), (25, "b"), (44, "a"), (200, "c"), (201, "a"), (260, "c")]
    panes = pane_counts(_messages(spark, items).withColumnRenamed("value", "word"), ["word"], 10)
    stretches = window_stretches(panes, ["word"], 60, 10)
    listed = stretches.selectExpr("explode(sequence(from_end, to_end, interval 10 seconds)) AS window_end", "word", "number")
    assert rows(listed) == rows(keep_zero_windows(panes, ["word"], 60, 10))
    by_word = {}
    for r in sorted(stretches.collect(), key=lambda r: (r.word, r.from_end)):
        by_word.setdefault(r.word, []).append(r)
    for runs in by_word.values():
        assert all(a.number != b.number and b.from_end - a.to_end == dt.timedelta(seconds=10) for a, b in zip(runs, runs[1:]))
    assert len({runs[-1].to_end for runs in by_word.values()}) == 1


def _brute_trends(items, window, slide, top):
    out = []
    for end in range(slide, max(s for s, _ in items) + 2 * window + slide, slide):
        now = Counter(w for s, w in items if end - window <= s < end)
        past = Counter(w for s, w in items if end - 2 * window <= s < end - window)
        order = sorted((past[w] - n, w.encode(), w) for w, n in now.items() if n > past[w])[:top]
        out += [(dt.datetime.fromtimestamp(end, dt.timezone.utc).replace(tzinfo=None), k + 1, w, now[w], past[w])
                for k, (_, _, w) in enumerate(order)]
    return out


def test_trends_follow_late_rows_over_batches(spark, scratch):
    words = ["a", "b", "Ä", "", "zz", "漢"]
    items = [(7 * k % 300, words[k * k % 6]) for k in range(120)] + [(3, "zz"), (290, "b"), (5, "a"), (5, "a"), (64, "b")]
    msgs = _messages(spark, items).replace("", "  ", "value").selectExpr(
        "topic", "part", "msg_offset", "key", "if(value = '  ', '', value) AS value", "ts")
    for k, (low, high) in enumerate([(0, 60), (60, 119), (119, 122), (122, 130)]):
        part = msgs.where(f"msg_offset >= {low} AND msg_offset < {high}")
        part.coalesce(1).write.mode("append").parquet(f"{scratch}/src")
        start_trending_words(replay_stream(spark, f"{scratch}/src"), pane_table(f"{scratch}/panes", merge_every=2),
                             ParquetBatchSink(f"{scratch}/trends"), f"{scratch}/cp", top=3, window_seconds=60,
                             trigger=BOUNDED).awaitTermination()
    got = latest_trends(read_batch_table(spark, f"{scratch}/trends"))
    assert rows(got) == sorted(_brute_trends(items, 60, 10, 3), key=lambda r: tuple((False, str(x)) for x in r))


def test_a_window_is_cut_down_before_its_words_are_shuffled(spark):
    panes = spark.range(5000).selectExpr("timestamp_seconds(id % 7 * 10) AS pane_start", "concat('w', id) AS word", "id AS number")
    plan = rising_most(panes, ["word"])._jdf.queryExecution().executedPlan().toString()
    last_shuffle = plan.index("Exchange hashpartitioning(_end")
    assert "WindowGroupLimit" in plan[:last_shuffle] and "Partial" in plan[last_shuffle:].split("Exchange", 2)[1]


def test_each_message_is_stored_once_in_the_table_of_its_key(spark, scratch):
    at = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    first = [("t", 0, 5, "tb1", "1,a", at), ("t", 0, 6, "TB1", "2,b", at), ("t", 0, 7, "tb1 ", "x", at), ("t", 1, 5, "tb1", "3,c", at),
             ("t", 0, 6, "TB1", "2,b", at), ("t", 0, 9, None, "4,d", at), ("t", 0, 10, "tb1", "no,number", at)]
    again = [("t", 0, 6, "TB1", "2,b", at), ("t", 0, 8, "tb1", "5,e", at), ("t", 0, 9, None, "4,d", at)]
    later = [("t", 0, 5, "tb1", "1,a", at), ("t", 0, 70_000, "tb2", "", at), ("t", 0, 8, "tb1", "5,e", at), ("t", 0, 11, "", "6,f", at)]
    tables = KeyedTables(f"{scratch}/tables", buckets=4, merge_every=2)
    for part in (first, again, later, later[:1]):
        spark.createDataFrame(part, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/src")
        start_keyed_tables(replay_stream(spark, f"{scratch}/src"), tables, f"{scratch}/cp", trigger=BOUNDED).awaitTermination()
    stored = tables.all_tables(spark).select("table_name", "part", "msg_offset", "id", "word")
    assert rows(stored) == rows(spark.createDataFrame([
        ("tb1", 0, 5, 1, "a"), ("tb1", 1, 5, 3, "c"), ("tb1", 0, 8, 5, "e"), ("TB1", 0, 6, 2, "b"), ("tb1 ", 0, 7, 1, "x"),
        ("tb2", 0, 70_000, 1, "")], stored.schema))
    assert rows(tables.rejected(spark).select("msg_offset")) == [(10,), (11,), (9,)]
    one = tables.table(spark, "tb1")
    assert rows(one.select("id")) == [(1,), (3,), (5,)] and len({x.partition("bucket=")[2][0] for x in one.inputFiles()}) == 1


@pytest.mark.parametrize("job, sql", [
    (streams.sliding_word_count_stretches, streams.SLIDING_WORD_COUNT_STRETCHES_SQL),
    (streams.sliding_trending_words, streams.SLIDING_TRENDING_WORDS_SQL),
    (restarts.keyed_stream_to_stored_tables, restarts.KEYED_STREAM_TO_STORED_TABLES_SQL),
    (messages.delivered_offset_ranges, messages.DELIVERED_OFFSET_RANGES_SQL),
])
def test_jobs_match_their_sql(spark, folder, job, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("text_messages", "keyed_messages"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    assert_same_rows(job(spark, folder), con.execute(sql))
