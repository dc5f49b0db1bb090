"""Word counts over text message streams.

* :func:`start_batch_word_count` - words per epoch-aligned interval of event
  time (2 s, 3 s, ...), counts restarting in every interval.
* :func:`start_pane_word_count` - 10-second pane counts kept in a table of
  batches; sliding 10-minute counts are derived from it at any time and hold
  every row however late it arrives. Optionally every batch also emits the
  windows it changed (:func:`latest_windows` reads the current counts).
* :func:`start_trending_words` - every batch emits the words that rose most in the
  windows it changed (:func:`latest_trends` reads the current ranking).
* :func:`start_sliding_word_count_watermark` - sliding counts emitted once per
  closed window; rows later than the watermark delay are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.operators.windows import (
    MICROS,
    changed_windows,
    closed_windows,
    interval_start,
    pane_counts,
    rising_most,
    windows_of_stretches,
)
from tessera.operators.words import tokenize
from tessera.sinks.files import write_batch_table
from tessera.sources.streams import parse_topics
from tessera.streaming.history import HistoryTable
from tessera.streaming.sinks import BatchSink, console_preview, fan_out

HOUR_MICROS = 3_600_000_000
PANE_SCHEMA = "pane_start timestamp, word string, number bigint"


def words_of(messages: DataFrame) -> DataFrame:
    """(ts, word) for every token of every message value."""
    return tokenize(messages, "value", keep=("ts",), with_pos=False)


def interval_word_counts(batch: DataFrame, interval_seconds: int, count_type: str = "bigint") -> DataFrame:
    """batch_start, word, number for one bounded batch of messages."""
    return (
        words_of(batch)
        .groupBy(interval_start("ts", interval_seconds).alias("batch_start"), "word")
        .agg(F.count(F.lit(1)).cast(count_type).alias("number"))
    )


def _select_topics(messages: DataFrame, topics: str | Sequence[str] | None) -> DataFrame:
    if topics is None:
        return messages
    return messages.filter(F.col("topic").isin(parse_topics(topics)))


def _start(stream: DataFrame, process, checkpoint: str, trigger: dict, name: str | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).trigger(**trigger)
    if name:
        writer = writer.queryName(name)
    return writer.start()


def start_batch_word_count(
    messages: DataFrame,
    sink: BatchSink,
    checkpoint: str,
    interval_seconds: int = 2,
    topics: str | Sequence[str] | None = None,
    preview_rows: int | None = 10,
    count_type: str = "bigint",
    trigger: dict | None = None,
    name: str | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Count words per ``interval_seconds`` of event time in each micro-batch.

    Only ``value`` and ``ts`` are read; ``topics`` restricts the input. Each
    batch's (batch_start, word, number) rows go to ``sink`` and, with
    ``preview_rows``, the first rows to the console. ``partitions`` rebalances
    each micro-batch before tokenising, for sources with few, large partitions.
    """
    values = _select_topics(messages, topics).select("ts", "value")
    if partitions:
        values = values.repartition(partitions)
    deliver = fan_out(sink, console_preview(preview_rows) if preview_rows else None)

    def process(batch: DataFrame, batch_id: int) -> None:
        deliver(interval_word_counts(batch, interval_seconds, count_type), batch_id)

    trigger = trigger or {"processingTime": f"{interval_seconds} seconds"}
    return _start(values, process, checkpoint, trigger, name)


def summed_interval_counts(written: DataFrame, count_type: str = "bigint") -> DataFrame:
    """Final (batch_start, word, number) from a table of batches: extra rows for one key add up."""
    return written.groupBy("batch_start", "word").agg(F.sum("number").cast(count_type).alias("number"))


def pane_table(path: str, merge_every: int = 360) -> HistoryTable:
    """Stored (pane_start, word, number), read by whole hours since the epoch (``pane_hour``)."""
    def added_up(panes: DataFrame) -> DataFrame:
        return panes.groupBy("pane_hour", "pane_start", "word").agg(F.sum("number").alias("number"))

    return HistoryTable(path, "pane_hour", PANE_SCHEMA, merge_every, added_up)


def _by_hour(panes: DataFrame) -> DataFrame:
    return panes.withColumn("pane_hour", F.floor(F.unix_micros("pane_start") / HOUR_MICROS).cast("bigint"))


def _hours_near(panes: DataFrame, reach_seconds: int) -> list[int]:
    """The hours within ``reach_seconds`` of any pane: a few numbers for each hour of the batch."""
    micros, reach = F.unix_micros("pane_start"), reach_seconds * MICROS
    hours = F.sequence(F.floor((micros - reach) / HOUR_MICROS), F.floor((micros + reach) / HOUR_MICROS))
    return [x[0] for x in panes.select("pane_start").distinct().select(F.explode(hours)).distinct().collect()]


def start_pane_word_count(
    messages: DataFrame,
    sink: BatchSink,
    checkpoint: str,
    pane_seconds: int = 10,
    trigger: dict | None = None,
    name: str | None = None,
    windows: BatchSink | None = None,
    window_seconds: int = 600,
) -> StreamingQuery:
    """Write (pane_start, word, number) for every micro-batch; the window state lives in the sink.

    With ``windows``, ``sink`` must be a :func:`pane_table`, and every micro-batch
    also emits the window counts it changed, computed from all panes stored so far:
    (window_end, word, number, stretch) tagged with the batch, as
    :func:`tessera.operators.windows.changed_windows` gives them. Only the hours
    around the batch's own panes are opened. The latest batch's row for a window
    holds its count (:func:`latest_windows`).
    """
    if windows is not None and not isinstance(sink, HistoryTable):
        raise ValueError("emitting windows needs a pane table as sink")

    def changed(new: DataFrame, earlier: DataFrame) -> DataFrame:
        known = earlier.join(new.select("word").distinct(), "word", "left_semi")
        both = new.withColumn("_new", F.lit(True)).unionByName(known.withColumn("_new", F.lit(False)))
        return changed_windows(both, ["word"], "_new", window_seconds, pane_seconds)

    return _start_panes(messages, sink, checkpoint, pane_seconds, trigger, name, windows, changed, window_seconds)


def _start_panes(messages: DataFrame, sink: BatchSink, checkpoint: str, pane_seconds: int, trigger: dict | None,
                 name: str | None, results: BatchSink | None, compute, reach_seconds: int) -> StreamingQuery:
    """Store each micro-batch's panes and emit ``compute(its panes, earlier panes within reach)``."""
    def process(batch: DataFrame, batch_id: int) -> None:
        panes = pane_counts(words_of(batch), ["word"], pane_seconds)
        if not isinstance(sink, HistoryTable):
            sink(panes, batch_id)
            return
        panes = panes.persist()
        try:
            sink(_by_hour(panes), batch_id)
            if results is not None:
                earlier = sink.before(batch.sparkSession, batch_id, _hours_near(panes, reach_seconds)).drop("pane_hour")
                results(compute(panes, earlier), batch_id)
        finally:
            panes.unpersist()

    trigger = trigger or {"processingTime": f"{pane_seconds} seconds"}
    return _start(messages.select("ts", "value"), process, checkpoint, trigger, name)


def start_trending_words(
    messages: DataFrame,
    panes: HistoryTable,
    trends: BatchSink,
    checkpoint: str,
    top: int = 10,
    window_seconds: int = 600,
    slide_seconds: int = 10,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Every ``slide_seconds``, rank the words that rose most against the window before.

    Each micro-batch stores its panes in ``panes`` and emits the ranking of every
    window end that it changed, over all panes stored so far: window_end, rank,
    word, number, previous (:func:`tessera.operators.windows.rising_most`). A
    window end where no word rises any more gives one row of nulls, which takes
    back an earlier ranking. Read the result with :func:`latest_trends`.
    """
    reach = 2 * window_seconds

    def changed(new: DataFrame, earlier: DataFrame) -> DataFrame:
        slide = slide_seconds * MICROS
        ends = F.sequence(F.unix_micros("pane_start") + slide, F.unix_micros("pane_start") + reach * MICROS, F.lit(slide))
        touched = new.select("pane_start").distinct().select(F.explode(ends).alias("_end")).distinct()
        touched = touched.select(F.timestamp_micros("_end").alias("window_end"))
        ranked = rising_most(new.unionByName(earlier), ["word"], top, window_seconds, slide_seconds)
        return touched.join(ranked, "window_end", "left")

    return _start_panes(messages, panes, checkpoint, slide_seconds, trigger, name, trends, changed, reach)


def latest_trends(emitted: DataFrame) -> DataFrame:
    """(window_end, rank, word, number, previous) from emitted rankings: each window's latest batch."""
    newest = Window.partitionBy("window_end").orderBy(F.desc("batch_id"))
    latest = emitted.withColumn("_age", F.rank().over(newest)).where("_age = 1 AND rank IS NOT NULL")
    return latest.select("window_end", "rank", "word", "number", "previous")


def latest_windows(emitted: DataFrame) -> DataFrame:
    """(window_end, word, number) from emitted window rows: the latest batch's value per window."""
    return windows_of_stretches(emitted, ["word"], "batch_id")


def start_sliding_word_count_watermark(
    messages: DataFrame,
    path: str,
    checkpoint: str,
    delay: str = "1 minute",
    window: str = "10 minutes",
    slide: str = "10 seconds",
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Each closed window once, late rows beyond ``delay`` dropped.

    Spark's state holds one row per open pane and word. Panes of one slide that the
    watermark closes are stored beside the checkpoint, and every micro-batch adds
    up the windows that end between the watermarks of the last batch and its own.
    Output: a Parquet folder of (window_end, word, number), one part per batch.
    """
    spark, state = messages.sparkSession, pane_table(f"{checkpoint}/closed-panes")
    span = lambda length: F.expr(f"INTERVAL '{length}'")
    epoch = F.timestamp_seconds(F.lit(0))
    window_us, slide_us = spark.range(1).select(*[F.unix_micros(epoch + span(x)) for x in (window, slide)]).first()
    # Each word also leaves a mark, without a word, in the last pane that its time closes.
    # The latest mark among the closed panes so tells how far the watermark has come.
    mark = F.struct((F.col("ts") - span(delay) - span(slide)).alias("ts"), F.lit(None).cast("string").alias("word"))
    words = words_of(messages.select("ts", "value")).select(F.inline(F.array(F.struct("ts", "word"), mark)))
    panes = words.withWatermark("ts", delay).groupBy(F.window("ts", slide).alias("pane"), "word").agg(F.count(F.lit(1)).alias("number"))

    def process(batch: DataFrame, batch_id: int) -> None:
        session, reached = batch.sparkSession, f"{checkpoint}/closed-until"
        closed = batch.persist()
        try:
            new = closed.where("word IS NOT NULL")
            state(_by_hour(new), batch_id)
            after = session.read.parquet(f"{reached}/batch_id={batch_id - 1}").first()[0] if batch_id else None
            latest = closed.where("word IS NULL").agg(F.max(F.unix_micros("pane_start"))).first()[0]
            until = after if latest is None else latest + slide_us
            near = [] if after is None else range((after - window_us) // HOUR_MICROS, after // HOUR_MICROS + 1)
            held = new.unionByName(state.before(session, batch_id, near).drop("pane_hour"))
            write_batch_table(closed_windows(held, ["word"], after, until or 0, window_us, slide_us), path, batch_id)
            write_batch_table(session.range(1).select(F.lit(until).cast("bigint").alias("until")), reached, batch_id)
        finally:
            closed.unpersist()

    return _start(panes.select(F.col("pane.start").alias("pane_start"), "word", "number"), process, checkpoint,
                  trigger or {"processingTime": slide}, name)
