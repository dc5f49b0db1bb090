"""Streaming jobs, run over stored message tables.

Each job has a live form (``*_job``) that reads a broker or socket and runs
until stopped, and a replay form ``(spark, folder)`` that streams the stored
messages of ``folder`` through the very same stream definition with an
``availableNow`` trigger, then returns the result read back from the sink.
Checkpoints and sink tables are kept under the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.operators.arrival import arrival_lateness, lateness_histogram
from tessera.operators.messages import parse_records, route_by_key
from tessera.operators.windows import fill_intervals, keep_zero_windows, pane_counts, sliding_from_panes, window_stretches
from tessera.plans.messages import FIELDS_SQL_EXPR, STORED_TABLE, TOKENS_SQL_EXPR, register_tmp
from tessera.session import run_folder, table_path
from tessera.sinks.files import read_batch_table
from tessera.sinks.jdbc import JdbcTarget
from tessera.sources.streams import (
    MESSAGE_COLUMNS,
    heartbeat_stream,
    kafka_stream,
    replay_in_slices,
    replay_stream,
    socket_stream,
)
from tessera.sources.tables import read_table
from tessera.streaming.routed import final_routed_counts, start_route_panes, start_routed_sql
from tessera.streaming.sinks import BatchSink, JdbcBatchSink, ParquetBatchSink
from tessera.streaming.word_counts import (
    latest_trends,
    pane_table,
    start_batch_word_count,
    start_pane_word_count,
    start_sliding_word_count_watermark,
    start_trending_words,
    summed_interval_counts,
)

# Topics of the direct word count, and the consumer-group subscription.
DIRECT_TOPICS = "lines-eu,lines-us,lines-ap"
GROUP_TOPICS = "lines-eu,lines-us"

BOUNDED = {"availableNow": True}


# Most that one micro-batch takes from stored files and from a broker; the rest waits for the next.
BATCH_FILES = 256
BATCH_MESSAGES = 5_000_000

# Slices of the replay whose watermark has to move.
WATERMARK_SLICES = 8


def _text_stream(spark: SparkSession, folder: str) -> DataFrame:
    return replay_stream(spark, table_path(folder, "text_messages"), max_files_per_trigger=BATCH_FILES)


def _keyed_stream(spark: SparkSession, folder: str) -> DataFrame:
    return replay_stream(spark, table_path(folder, "keyed_messages"), max_files_per_trigger=BATCH_FILES)


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _word_count_replay(spark: SparkSession, folder: str, purpose: str, interval: int, topics: str | None,
                       count_type: str = "bigint", preview_rows: int | None = 10) -> DataFrame:
    run = run_folder(spark, purpose)
    _finish(start_batch_word_count(
        _text_stream(spark, folder), ParquetBatchSink(f"{run}/counts"), f"{run}/checkpoint",
        interval_seconds=interval, topics=topics, preview_rows=preview_rows, count_type=count_type,
        trigger=BOUNDED,
    ))
    return summed_interval_counts(read_batch_table(spark, f"{run}/counts"), count_type)


def kafka_direct_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Words per 2-second interval over the three text topics: batch_start, word, number."""
    return _word_count_replay(spark, folder, "direct-word-count", 2, DIRECT_TOPICS)


def kafka_group_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Words per 2-second interval over the subscribed topics lines-eu and lines-us."""
    return _word_count_replay(spark, folder, "group-word-count", 2, GROUP_TOPICS)


def socket_word_count_to_db(spark: SparkSession, folder: str) -> DataFrame:
    """Words per 3-second interval of every line, number as int: batch_start, word, number.

    The replay appends each batch to a table of batches in the shared folder;
    :func:`socket_word_count_job` appends to a database table instead.
    """
    return _word_count_replay(spark, folder, "socket-word-count", 3, None, count_type="int", preview_rows=None)


def _panes_replay(spark: SparkSession, folder: str, purpose: str) -> DataFrame:
    run = run_folder(spark, purpose)
    _finish(start_pane_word_count(_text_stream(spark, folder), ParquetBatchSink(f"{run}/panes"),
                                  f"{run}/checkpoint", trigger=BOUNDED))
    return read_batch_table(spark, f"{run}/panes")


def kafka_sliding_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Each word's count over the 10 minutes before every 10-second window end.

    Returns window_end, word, number for every window holding the word. The
    stream stores 10-second pane counts per micro-batch in its table of batches
    (the window state, kept beside the checkpoint); windows are summed from all
    stored panes, so late rows count in every window holding their ts. The live
    form (:func:`kafka_sliding_word_count_job`) also emits the changed windows
    every 10 seconds; their latest values equal this result.
    """
    return sliding_from_panes(_panes_replay(spark, folder, "sliding-word-count"), ["word"])


def sliding_word_count_keep_zeros(spark: SparkSession, folder: str) -> DataFrame:
    """Sliding counts where a word stays with count 0 after leaving the window."""
    return keep_zero_windows(_panes_replay(spark, folder, "sliding-keep-zeros"), ["word"])


def sliding_word_count_stretches(spark: SparkSession, folder: str) -> DataFrame:
    """Sliding counts, zeros of expired words included, as stretches of one count.

    Returns word, from_end, to_end, number: the word has that count at every
    10-second window end from ``from_end`` to ``to_end``. The rows grow with the
    changes of the counts and not with words times time, as those of
    :func:`sliding_word_count_keep_zeros` do.
    """
    return window_stretches(_panes_replay(spark, folder, "sliding-stretches"), ["word"])


def sliding_trending_words(spark: SparkSession, folder: str) -> DataFrame:
    """Every 10 seconds, the ten words that rose most over the last 10 minutes.

    Returns window_end, rank, word, number and previous, the count over the 10
    minutes before. Equal rises are ordered by word.
    """
    run = run_folder(spark, "trending-words")
    trends = ParquetBatchSink(f"{run}/trends")
    _finish(start_trending_words(_text_stream(spark, folder), pane_table(f"{run}/panes"), trends, f"{run}/checkpoint",
                                 trigger=BOUNDED))
    return latest_trends(read_batch_table(spark, trends.path))


def sliding_word_count_watermark(spark: SparkSession, folder: str, delay: str = "1 minute") -> DataFrame:
    """Sliding counts emitted once per closed window; rows later than ``delay`` are dropped.

    The messages arrive in slices, in the order of their offsets, and the
    watermark moves after each one: rows that lie further back than ``delay`` are
    dropped, and the state holds the windows of about one slice. Windows still
    open when the replay ends (the watermark has not passed their end) are not
    emitted.
    """
    run = run_folder(spark, "sliding-watermark")
    replay_in_slices(
        spark, read_table(spark, folder, "text_messages", list(MESSAGE_COLUMNS)), run,
        lambda stream, checkpoint: start_sliding_word_count_watermark(
            stream, f"{run}/windows", checkpoint, delay=delay, trigger=BOUNDED), WATERMARK_SLICES)
    return read_batch_table(spark, f"{run}/windows").select("window_end", "word", "number")


def _routed_replay(spark: SparkSession, folder: str, purpose: str) -> DataFrame:
    register_tmp(spark, folder)
    run = run_folder(spark, purpose)
    _finish(start_routed_sql(
        _keyed_stream(spark, folder), ParquetBatchSink(f"{run}/totals"), f"{run}/checkpoint",
        stored_table=STORED_TABLE, quarantine=ParquetBatchSink(f"{run}/rejects"), trigger=BOUNDED,
    ))
    return final_routed_counts(read_batch_table(spark, f"{run}/totals"), STORED_TABLE)


def routed_stream_sql_to_db(spark: SparkSession, folder: str) -> DataFrame:
    """Per 10-second interval: accepted records of tb1 and tb2 and the rows of tmp.

    Returns batch_start, tb, total, three rows per interval holding any keyed
    message. The replay writes to a table of batches; :func:`routed_stream_job`
    appends to a database table instead.
    """
    return _routed_replay(spark, folder, "routed-sql")


def routed_counts_with_heartbeat(spark: SparkSession, folder: str) -> DataFrame:
    """As :func:`routed_stream_sql_to_db`, plus intervals without messages (routes 0)."""
    counts = _routed_replay(spark, folder, "routed-heartbeat")
    return fill_intervals(counts, ["tb1", "tb2"], 10, constant_labels=[STORED_TABLE])


def sliding_route_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted records of tb1 and tb2 over the 10 minutes before each 10-second end.

    Returns window_end, tb, total for windows holding at least one record.
    Computed directly over the stored messages: per-route 10-second pane counts
    of the accepted records, summed into windows. The live form,
    :func:`sliding_route_counts_job`, stores the same panes every 10 seconds.
    """
    messages = read_table(spark, folder, "keyed_messages", ["topic", "part", "msg_offset", "key", "value", "ts"])
    records = parse_records(route_by_key(messages, extra=("ts",)), ident=("route", "ts"))
    panes = pane_counts(records.withColumnRenamed("route", "tb"), ["tb"], 10, count_col="total")
    return sliding_from_panes(panes, ["tb"], 600, 10, count_col="total")


def message_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """How late text messages arrive, per topic: topic, late_seconds, rows.

    ``late_seconds`` is 0 for rows in event-time order and otherwise the
    smallest power of two (seconds) covering how far the row lies behind earlier
    arrivals of its topic partition. Rows up to a bucket are kept by a watermark
    delay of that many seconds; use it to size the delay of the watermark jobs.
    """
    messages = read_table(spark, folder, "text_messages", ["topic", "part", "msg_offset", "ts"])
    return lateness_histogram(messages)


def watermark_drop_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that a watermark would drop, per topic and delay: topic, delay_seconds, dropped.

    Delays double from 1 to 65536 seconds. Each topic partition has its own
    watermark, the latest time of its earlier arrivals less the delay. Confirms a
    delay chosen from :func:`message_lateness`.
    """
    late = arrival_lateness(read_table(spark, folder, "text_messages", ["topic", "part", "msg_offset", "ts"]))
    delays = [1 << k for k in range(17)]
    counts = late.groupBy("topic").agg(*[F.count_if(F.col("late_us") > d * 1_000_000).alias(str(d)) for d in delays])
    cells = F.array(*[F.struct(F.lit(d).cast("bigint").alias("delay_seconds"), F.col(str(d)).alias("dropped")) for d in delays])
    return counts.select("topic", F.inline(cells))


# Live forms: the same stream definitions over a broker or a socket.


def kafka_direct_word_count_job(
    spark: SparkSession, brokers: str, topics: str, sink: BatchSink, checkpoint: str,
    security_protocol: str | None = None,
) -> StreamingQuery:
    """Direct broker read of ``topics`` from the latest offsets, words per 2 seconds."""
    stream = kafka_stream(spark, brokers=brokers, topics=topics, max_messages=BATCH_MESSAGES, security_protocol=security_protocol)
    return start_batch_word_count(stream, sink, checkpoint, interval_seconds=2)


def kafka_group_word_count_job(
    spark: SparkSession, brokers: str, group_id: str, topics: str, readers: int, sink: BatchSink,
    checkpoint: str, security_protocol: str | None = None,
) -> StreamingQuery:
    """Consumer-group subscription with at least ``readers`` input partitions, words per 2 seconds."""
    stream = kafka_stream(spark, brokers=brokers, topics=topics, max_messages=BATCH_MESSAGES, group_id=group_id, readers=readers,
                          security_protocol=security_protocol)
    return start_batch_word_count(stream, sink, checkpoint, interval_seconds=2)


def socket_word_count_job(
    spark: SparkSession, host: str, port: int, target: JdbcTarget, checkpoint: str
) -> StreamingQuery:
    """Socket lines, words per 3 seconds appended to ``target`` as (word, number int)."""
    sink = JdbcBatchSink(target, columns=[("word", "word", None), ("number", "number", "int")])
    return start_batch_word_count(socket_stream(spark, host, port), sink, checkpoint, interval_seconds=3,
                                  preview_rows=None, count_type="int")


def kafka_sliding_word_count_job(
    spark: SparkSession, brokers: str, topics: str, pane_folder: str, window_folder: str, checkpoint: str,
    security_protocol: str | None = None,
) -> StreamingQuery:
    """Every 10 seconds: store pane counts under ``pane_folder`` and emit the changed windows to ``window_folder``.

    Read the current counts with :func:`tessera.streaming.word_counts.latest_windows`
    over ``window_folder``, or recompute them with :func:`sliding_from_panes` over
    the panes, ``pane_table(pane_folder).read(spark)``.
    """
    stream = kafka_stream(spark, brokers=brokers, topics=topics, max_messages=BATCH_MESSAGES, security_protocol=security_protocol,
                          starting_offsets="earliest")
    return start_pane_word_count(stream, pane_table(pane_folder), checkpoint, windows=ParquetBatchSink(window_folder))


def trending_words_job(
    spark: SparkSession, brokers: str, topics: str, pane_folder: str, trend_folder: str, checkpoint: str,
    security_protocol: str | None = None,
) -> StreamingQuery:
    """Every 10 seconds: rank the ten words that rose most, for every window end that new messages changed.

    Read the current ranking with :func:`tessera.streaming.word_counts.latest_trends`
    over ``trend_folder``.
    """
    stream = kafka_stream(spark, brokers=brokers, topics=topics, max_messages=BATCH_MESSAGES, security_protocol=security_protocol,
                          starting_offsets="earliest")
    return start_trending_words(stream, pane_table(pane_folder), ParquetBatchSink(trend_folder), checkpoint)


def routed_stream_job(
    spark: SparkSession, brokers: str, topics: str, target: JdbcTarget, checkpoint: str,
    quarantine_path: str, group_id: str | None = None, security_protocol: str | None = None,
    heartbeat: bool = False,
) -> StreamingQuery:
    """Routed SQL counts every 10 seconds appended to ``target`` as (word, number) tagged by batch.

    With ``heartbeat`` a keyless message every second joins the stream, so
    intervals in which nothing arrived still report their three rows.
    """
    stream = kafka_stream(spark, brokers=brokers, topics=topics, max_messages=BATCH_MESSAGES, group_id=group_id,
                          security_protocol=security_protocol)
    if heartbeat:
        stream = stream.unionByName(heartbeat_stream(spark))
    sink = JdbcBatchSink(
        target,
        columns=[("batch_start", "batch_start", None), ("tb", "word", None), ("total", "number", "int")],
        tag_batch=True,
    )
    return start_routed_sql(stream, sink, checkpoint, quarantine=ParquetBatchSink(quarantine_path))


def sliding_route_counts_job(
    spark: SparkSession, brokers: str, topics: str, pane_table: str, quarantine_path: str, checkpoint: str,
    group_id: str | None = None, security_protocol: str | None = None,
) -> StreamingQuery:
    """Every 10 seconds: store per-route pane counts of accepted records in ``pane_table``.

    Read the windows with ``sliding_from_panes(panes, ["tb"], 600, 10, count_col="total")``.
    """
    stream = kafka_stream(spark, brokers=brokers, topics=topics, max_messages=BATCH_MESSAGES, group_id=group_id,
                          security_protocol=security_protocol, starting_offsets="earliest")
    return start_route_panes(stream, ParquetBatchSink(pane_table), checkpoint,
                             quarantine=ParquetBatchSink(quarantine_path))


def append_word_counts(spark: SparkSession, folder: str, target: JdbcTarget) -> DataFrame:
    """Append (word, number int) for every word of the text messages to ``target``; no updates."""
    from tessera.plans.messages import word_count
    from tessera.sinks.jdbc import append_jdbc

    counts = word_count(spark, folder).select("word", F.col("number").cast("int").alias("number"))
    append_jdbc(counts, target)
    return counts


# Expected results as SQL (DuckDB) for the replay forms, over views named like the tables.


def _interval_word_count_sql(seconds: int, topics: str | None, count_type: str) -> str:
    where = ""
    if topics:
        names = ", ".join(f"'{t}'" for t in topics.split(","))
        where = f"WHERE topic IN ({names})"
    width = seconds * 1_000_000
    return f"""
SELECT make_timestamp((epoch_us(ts) // {width}) * {width}) AS batch_start, word, count(*)::{count_type} AS number
FROM (SELECT ts, unnest({TOKENS_SQL_EXPR.format(c='value')}) AS word FROM text_messages {where})
GROUP BY ALL
"""


KAFKA_DIRECT_WORD_COUNT_SQL = _interval_word_count_sql(2, DIRECT_TOPICS, "BIGINT")
KAFKA_GROUP_WORD_COUNT_SQL = _interval_word_count_sql(2, GROUP_TOPICS, "BIGINT")
SOCKET_WORD_COUNT_TO_DB_SQL = _interval_word_count_sql(3, None, "INTEGER")

KAFKA_SLIDING_WORD_COUNT_SQL = f"""
SELECT make_timestamp(((epoch_us(ts) // 10000000) + k) * 10000000) AS window_end, word, count(*)::BIGINT AS number
FROM (SELECT ts, unnest({TOKENS_SQL_EXPR.format(c='value')}) AS word FROM text_messages), range(1, 61) t(k)
GROUP BY ALL
"""

SLIDING_WORD_COUNT_STRETCHES_SQL = f"""
WITH counts AS ({KAFKA_SLIDING_WORD_COUNT_SQL}),
last AS (SELECT max(window_end) AS last_end FROM counts),
levels AS (
  SELECT * FROM counts
  UNION ALL
  SELECT c.window_end + INTERVAL 10 SECOND, c.word, 0 FROM counts c, last
  WHERE c.window_end < last_end
    AND NOT EXISTS (SELECT 1 FROM counts d WHERE d.word = c.word AND d.window_end = c.window_end + INTERVAL 10 SECOND)
), changes AS (
  SELECT *, lag(number) OVER (PARTITION BY word ORDER BY window_end) AS before FROM levels
)
SELECT word, window_end AS from_end,
       coalesce(lead(window_end) OVER (PARTITION BY word ORDER BY window_end) - INTERVAL 10 SECOND, last_end) AS to_end, number
FROM changes, last WHERE number IS DISTINCT FROM before
"""

SLIDING_TRENDING_WORDS_SQL = f"""
WITH counts AS (
  SELECT make_timestamp(((epoch_us(ts) // 10000000) + k) * 10000000) AS window_end, word,
         (count(*) FILTER (k <= 60))::BIGINT AS number, (count(*) FILTER (k > 60))::BIGINT AS previous
  FROM (SELECT ts, unnest({TOKENS_SQL_EXPR.format(c='value')}) AS word FROM text_messages), range(1, 121) t(k)
  GROUP BY ALL
)
SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY number - previous DESC, word)::INTEGER AS rank,
       word, number, previous
FROM counts WHERE number > previous QUALIFY rank <= 10
"""

_KEYED_RECORDS = f"""
WITH m AS (
  SELECT key, value, ts, make_timestamp((epoch_us(ts) // 10000000) * 10000000) AS batch_start,
         {FIELDS_SQL_EXPR.format(c='value')} AS f
  FROM keyed_messages
), t AS (
  SELECT *, len(f) = 2 AS two,
         CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS pid
  FROM m
), r AS (
  SELECT key, ts, batch_start,
         key IN ('tb1', 'tb2') AND value IS NOT NULL AND (NOT two OR pid IS NOT NULL) AS accepted
  FROM t
), per_interval AS (
  SELECT batch_start,
         count(*) FILTER (WHERE accepted AND key = 'tb1')::BIGINT AS tb1,
         count(*) FILTER (WHERE accepted AND key = 'tb2')::BIGINT AS tb2
  FROM r GROUP BY batch_start
)
"""

ROUTED_STREAM_SQL_TO_DB_SQL = _KEYED_RECORDS + """
SELECT batch_start, 'tb1' AS tb, tb1 AS total FROM per_interval
UNION ALL SELECT batch_start, 'tb2', tb2 FROM per_interval
UNION ALL SELECT batch_start, 'tmp', (SELECT count(*) FROM tmp_records)::BIGINT FROM per_interval
"""

ROUTED_COUNTS_WITH_HEARTBEAT_SQL = _KEYED_RECORDS + """
, grid AS (
  SELECT unnest(generate_series(min(batch_start), max(batch_start), INTERVAL 10 SECOND)) AS batch_start
  FROM per_interval
), filled AS (
  SELECT g.batch_start, coalesce(p.tb1, 0) AS tb1, coalesce(p.tb2, 0) AS tb2
  FROM grid g LEFT JOIN per_interval p USING (batch_start)
)
SELECT batch_start, 'tb1' AS tb, tb1::BIGINT AS total FROM filled
UNION ALL SELECT batch_start, 'tb2', tb2::BIGINT FROM filled
UNION ALL SELECT batch_start, 'tmp', (SELECT count(*) FROM tmp_records)::BIGINT FROM filled
"""

SLIDING_ROUTE_COUNTS_SQL = _KEYED_RECORDS + """
SELECT make_timestamp(((epoch_us(ts) // 10000000) + k) * 10000000) AS window_end, key AS tb, count(*)::BIGINT AS total
FROM r, range(1, 61) t(k) WHERE accepted
GROUP BY ALL
"""

MESSAGE_LATENESS_SQL = """
WITH p AS (
  SELECT topic, ts, max(ts) OVER (PARTITION BY topic, part ORDER BY msg_offset
                                  RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM text_messages
), s AS (
  SELECT topic, CAST(ceil(greatest(coalesce(epoch_us(prior) - epoch_us(ts), 0), 0) / 1000000) AS BIGINT) AS sec
  FROM p
)
SELECT topic,
       CASE WHEN sec = 0 THEN 0 WHEN sec = 1 THEN 1 ELSE (1::BIGINT << length(bin(sec - 1))) END AS late_seconds,
       count(*)::BIGINT AS rows
FROM s GROUP BY ALL
"""

WATERMARK_DROP_COUNTS_SQL = """
WITH p AS (
  SELECT topic, ts, max(ts) OVER (PARTITION BY topic, part ORDER BY msg_offset
                                  RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM text_messages
)
SELECT topic, (1::BIGINT << k) AS delay_seconds,
       count(*) FILTER (WHERE epoch_us(prior) - epoch_us(ts) > (1::BIGINT << k) * 1000000)::BIGINT AS dropped
FROM p, range(0, 17) t(k) GROUP BY ALL
"""
