"""Jobs restarted on their checkpoint, and replays in arrival order."""

import datetime as dt

import pytest

from tessera.plans import restarts, streams
from tessera.sources.streams import MESSAGE_SCHEMA, arrival_slices
from tests.helpers import rows


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.mark.parametrize("restarted, straight", [
    (restarts.stream_checkpoint_resume, streams.kafka_direct_word_count),
    (restarts.socket_word_count_resume, streams.socket_word_count_to_db),
    (restarts.sliding_count_resume, streams.kafka_sliding_word_count),
    (restarts.routed_stream_resume, streams.routed_stream_sql_to_db),
    (restarts.sliding_route_counts_resume, streams.sliding_route_counts),
])
def test_restarts_change_nothing(spark, folder, restarted, straight):
    a, b = restarted(spark, folder), straight(spark, folder)
    assert a.columns == b.columns and a.count() == b.count()
    assert a.exceptAll(b).count() == 0


def _message(offset, second, value, part=0):
    return ("t", part, offset, None, value, dt.datetime.fromtimestamp(second, dt.timezone.utc))


def test_slices_follow_offsets_of_each_partition(spark):
    messages = spark.createDataFrame([_message(k, k, "x") for k in range(8)] + [_message(100 + k, k, "x", 1) for k in range(4)],
                                     MESSAGE_SCHEMA)
    got = arrival_slices(messages, 4)
    assert rows(got.select("part", "msg_offset", "slice")) == sorted(
        [(0, k, k // 2) for k in range(8)] + [(1, 100 + k, k) for k in range(4)], key=lambda r: tuple((False, str(x)) for x in r))


def test_watermark_drops_rows_later_than_the_delay(spark, scratch):
    # Offsets 0 to 79 arrive in order, ten seconds apart; two late rows follow near the end.
    rows_ = [_message(k, 10_000 + 10 * k, "tick") for k in range(80)]
    rows_[70] = _message(70, 10_000 + 10 * 69 - 30, "slightly")
    rows_[71] = _message(71, 10_000, "lost")
    rows_ += [_message(80, 20_000, "end"), _message(81, 20_001, "end"), _message(90, 20_002, "end")]
    spark.createDataFrame(rows_, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{scratch}/tables/text_messages.parquet")
    got = {r.word for r in streams.sliding_word_count_watermark(spark, f"{scratch}/tables", delay="2 minutes").collect()}
    assert "tick" in got and "slightly" in got and "lost" not in got
