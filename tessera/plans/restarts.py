"""Streaming jobs that stop and start again on their checkpoint.

The stored messages arrive in slices; after each one the query ends, and the next
slice finds it started anew on the same checkpoint. The results equal those of
one uninterrupted run. Sources, checkpoints and results lie in the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators.versions import record_history
from tessera.operators.windows import sliding_from_panes
from tessera.plans.messages import FIELDS_SQL_EXPR, STORED_TABLE, register_tmp
from tessera.plans.streams import BATCH_FILES, BOUNDED, DIRECT_TOPICS
from tessera.session import run_folder
from tessera.sinks.files import read_batch_table
from tessera.sources.streams import MESSAGE_COLUMNS, replay_in_slices
from tessera.sources.tables import read_table
from tessera.streaming.keyed_tables import KeyedTables, start_keyed_tables
from tessera.streaming.routed import final_routed_counts, start_route_panes, start_routed_sql
from tessera.streaming.sinks import AppendBatchSink, ParquetBatchSink
from tessera.streaming.word_counts import (
    latest_windows,
    pane_table,
    start_batch_word_count,
    start_pane_word_count,
    summed_interval_counts,
)


def _replay(spark: SparkSession, folder: str, table: str, run: str, start) -> None:
    messages = read_table(spark, folder, table, list(MESSAGE_COLUMNS))
    replay_in_slices(spark, messages, run, start, max_files_per_trigger=BATCH_FILES)


def stream_checkpoint_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Words per 2-second interval of the three text topics, over several starts."""
    run = run_folder(spark, "resume-word-count")
    sink = ParquetBatchSink(f"{run}/counts")
    _replay(spark, folder, "text_messages", run, lambda stream, checkpoint: start_batch_word_count(
        stream, sink, checkpoint, interval_seconds=2, topics=DIRECT_TOPICS, preview_rows=None, trigger=BOUNDED))
    return summed_interval_counts(read_batch_table(spark, sink.path))


def socket_word_count_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Words per 3-second interval of every line (int counts), over several starts."""
    run = run_folder(spark, "resume-socket-count")
    sink = ParquetBatchSink(f"{run}/counts")
    _replay(spark, folder, "text_messages", run, lambda stream, checkpoint: start_batch_word_count(
        stream, sink, checkpoint, interval_seconds=3, preview_rows=None, count_type="int", trigger=BOUNDED))
    return summed_interval_counts(read_batch_table(spark, sink.path), "int")


def sliding_count_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Sliding 10-minute word counts whose panes survive each stop.

    Every batch emits the windows it changed, counted over all stored panes; the
    latest emission of a window is the result.
    """
    run = run_folder(spark, "resume-sliding")
    panes, windows = pane_table(f"{run}/panes"), ParquetBatchSink(f"{run}/windows")
    _replay(spark, folder, "text_messages", run, lambda stream, checkpoint: start_pane_word_count(
        stream, panes, checkpoint, trigger=BOUNDED, windows=windows))
    return latest_windows(read_batch_table(spark, windows.path))


def routed_stream_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Routed SQL counts appended at least once, tagged by batch; repeats go when read."""
    register_tmp(spark, folder)
    run = run_folder(spark, "resume-routed")
    sink = AppendBatchSink(f"{run}/totals")
    _replay(spark, folder, "keyed_messages", run, lambda stream, checkpoint: start_routed_sql(
        stream, sink, checkpoint, stored_table=STORED_TABLE, trigger=BOUNDED))
    return final_routed_counts(spark.read.parquet(sink.path), STORED_TABLE)


def sliding_route_counts_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Sliding 10-minute counts of records routed to tb1 and tb2, over several starts.

    Each batch stores its counts per route and 10-second pane; windows are summed
    from all stored panes: window_end, tb, total.
    """
    run = run_folder(spark, "resume-route-panes")
    panes = ParquetBatchSink(f"{run}/panes")
    _replay(spark, folder, "keyed_messages", run, lambda stream, checkpoint: start_route_panes(
        stream, panes, checkpoint, quarantine=ParquetBatchSink(f"{run}/rejects"), trigger=BOUNDED))
    return sliding_from_panes(read_batch_table(spark, panes.path), ["tb"], 600, 10, count_col="total")


def _keyed_tables(spark: SparkSession, folder: str, run: str) -> DataFrame:
    tables = KeyedTables(f"{run}/tables")
    _replay(spark, folder, "keyed_messages", run,
            lambda stream, checkpoint: start_keyed_tables(stream, tables, checkpoint, trigger=BOUNDED))
    return tables.all_tables(spark)


def keyed_stream_to_stored_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Store the keyed stream as (id, word) tables named by the message keys, over several starts.

    Returns the records of all tables: table_name, topic, part, msg_offset, id,
    word. Every message is stored once, however often it was delivered.
    """
    records = _keyed_tables(spark, folder, run_folder(spark, "keyed-tables"))
    return records.select("table_name", "topic", "part", "msg_offset", "id", "word")


def keyed_record_history(spark: SparkSession, folder: str) -> DataFrame:
    """Which word each id of each table held, from when to when: table_name, id, word, valid_from, valid_to.

    The keyed stream is stored over several starts as in
    :func:`keyed_stream_to_stored_tables`, its rejects in a quarantine; late records
    take their place by their own time.
    """
    run = run_folder(spark, "record-history")
    return record_history(_keyed_tables(spark, folder, run), f"{run}/history")


_KEYED_RECORDS = f"""
WITH m AS (
  SELECT DISTINCT key, topic, part, msg_offset, ts, value, {FIELDS_SQL_EXPR.format(c='value')} AS f
  FROM keyed_messages WHERE key <> '' AND value IS NOT NULL
), digits AS (
  SELECT *, CASE WHEN len(f) <> 2 THEN '1' WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN f[1] END AS digits FROM m
), records AS (
  SELECT key AS table_name, topic, part, msg_offset, ts, TRY_CAST(digits AS INTEGER) AS id,
         CASE WHEN len(f) = 2 THEN f[2] ELSE value END AS word
  FROM digits WHERE TRY_CAST(digits AS INTEGER) IS NOT NULL
)
"""

KEYED_STREAM_TO_STORED_TABLES_SQL = _KEYED_RECORDS + "SELECT table_name, topic, part, msg_offset, id, word FROM records"

KEYED_RECORD_HISTORY_SQL = _KEYED_RECORDS + """
, latest AS (
  SELECT * FROM records
  QUALIFY row_number() OVER (PARTITION BY table_name, id, ts ORDER BY topic DESC, part DESC, msg_offset DESC) = 1
), changes AS (
  SELECT * FROM latest QUALIFY lag(word) OVER (PARTITION BY table_name, id ORDER BY ts) IS DISTINCT FROM word
)
SELECT table_name, id, word, ts AS valid_from, lead(ts) OVER (PARTITION BY table_name, id ORDER BY ts) AS valid_to
FROM changes
"""
