import datetime as dt

from pyspark.sql import functions as F

from tessera.operators.windows import fill_intervals, keep_zero_windows, pane_counts, sliding_from_panes
from tests.helpers import rows

# (epoch second, word): a scaled-down stream, 30-second windows sliding by 10 seconds.
EVENTS = [(1, "a"), (2, "a"), (3, "b"), (11, "a"), (21, "c"), (31, "c"), (41, "c")]


def _events(spark):
    df = spark.createDataFrame(EVENTS, "sec long, word string")
    return df.select(F.timestamp_seconds("sec").alias("ts"), "word")


def _by_end(result, col="number"):
    out = {}
    for r in result.collect():
        out.setdefault(int(r.window_end.replace(tzinfo=dt.timezone.utc).timestamp()), {})[r.word] = r[col]
    return out


def test_tumbling_and_sliding(spark):
    panes = pane_counts(_events(spark), ["word"], 10)
    assert _by_end(sliding_from_panes(panes, ["word"], 10, 10)) == {
        10: {"a": 2, "b": 1}, 20: {"a": 1}, 30: {"c": 1}, 40: {"c": 1}, 50: {"c": 1}}
    assert _by_end(sliding_from_panes(panes, ["word"], 30, 10)) == {
        10: {"a": 2, "b": 1}, 20: {"a": 3, "b": 1}, 30: {"a": 3, "b": 1, "c": 1}, 40: {"a": 1, "c": 2},
        50: {"c": 3}, 60: {"c": 2}, 70: {"c": 1}}


def test_split_panes_add_up(spark):
    events = _events(spark)
    half = pane_counts(events.filter("word != 'a'"), ["word"], 10).union(
        pane_counts(events.filter("word = 'a'"), ["word"], 10)).union(
        pane_counts(events.filter("word = 'c'"), ["word"], 10).filter("false"))
    whole = pane_counts(events, ["word"], 10)
    assert rows(sliding_from_panes(half, ["word"], 30, 10)) == rows(sliding_from_panes(whole, ["word"], 30, 10))


def test_keep_zeros(spark):
    panes = pane_counts(_events(spark), ["word"], 10)
    got = _by_end(keep_zero_windows(panes, ["word"], 30, 10))
    assert got[40] == {"a": 1, "b": 0, "c": 2}
    assert got[50] == {"a": 0, "b": 0, "c": 3}
    assert got[70] == {"a": 0, "b": 0, "c": 1}
    assert max(got) == 70


def test_fill_intervals(spark):
    def t(s):
        return dt.datetime.fromtimestamp(s, dt.timezone.utc)

    res = spark.createDataFrame([(t(0), "tb1", 2), (t(0), "tb2", 0), (t(0), "tmp", 5), (t(30), "tb1", 1),
                                 (t(30), "tb2", 1), (t(30), "tmp", 5)], "batch_start timestamp, tb string, total bigint")
    got = fill_intervals(res, ["tb1", "tb2"], 10, constant_labels=["tmp"])
    assert got.count() == 12
    assert rows(got.filter("tb = 'tmp'").select("total").distinct()) == [(5,)]
    assert got.filter("tb = 'tb1'").agg(F.sum("total")).first()[0] == 3


def test_fill_intervals_from_a_very_old_start(spark):
    old, new = (dt.datetime.fromtimestamp(s, dt.timezone.utc) for s in (0, 30_000_000))
    res = spark.createDataFrame([(old, "tb1", 1), (new, "tb1", 2)], "batch_start timestamp, tb string, total bigint")
    got = fill_intervals(res, ["tb1"], 10)
    assert got.agg(F.count("*"), F.sum("total")).first() == (3_000_001, 3)
    assert fill_intervals(res.where("false"), ["tb1"], 10).count() == 0
