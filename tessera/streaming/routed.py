"""Routed per-batch SQL over a keyed message stream.

Every micro-batch: route messages to the named tables by exact key, parse the
payloads into (id, word) records (unparseable payloads go to a quarantine),
register each route's records as a session view, resolve the stored table from
the catalog, and count rows with SQL. One result row per event-time interval
present in the batch and per label (each route, then the stored table); a route
without rows reports 0. Results are appended to the sink tagged with the batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.operators.messages import DEFAULT_ROUTES, route_by_key, tag_records
from tessera.operators.windows import interval_start, pane_counts
from tessera.streaming.sinks import BatchSink

# Name of the per-batch view listing the intervals present in the batch.
INTERVALS_VIEW = "batch_intervals"


def routed_counts_sql(routes: Sequence[str], stored_table: str) -> str:
    """SQL counting each route's records and the stored table per interval, combined by UNION.

    Each route is counted per interval before it meets the interval list, so the
    join only sees one row per interval and route, however bursty an interval is.
    """
    parts = [
        f"SELECT i.batch_start, '{r}' AS tb, coalesce(c.n, 0) AS total "
        f"FROM {INTERVALS_VIEW} i LEFT JOIN "
        f"(SELECT batch_start, count(*) AS n FROM {r} GROUP BY batch_start) c ON c.batch_start = i.batch_start"
        for r in routes
    ]
    parts.append(
        f"SELECT i.batch_start, '{stored_table}' AS tb, (SELECT count(*) FROM {stored_table}) AS total "
        f"FROM {INTERVALS_VIEW} i"
    )
    return "\nUNION\n".join(parts)


def routed_messages(batch: DataFrame, interval_seconds: int, routes: Sequence[str]) -> DataFrame:
    """The parsed messages of the routes, each with the start of its interval."""
    timed = batch.withColumn("batch_start", interval_start("ts", interval_seconds))
    return tag_records(route_by_key(timed, routes, extra=("ts", "batch_start")))


def routed_batch_counts(
    tagged: DataFrame, intervals: DataFrame, routes: Sequence[str], stored_table: str,
    quarantine: BatchSink | None = None, batch_id: int = 0,
) -> DataFrame:
    """(batch_start, tb, total) for one bounded batch, from its routed messages and its interval starts.

    ``tagged`` comes from :func:`routed_messages` and should be persisted by the
    caller, since every route and the quarantine read it.
    """
    spark = tagged.sparkSession
    if quarantine is not None:
        quarantine(tagged.filter(~F.col("accepted")).select("route", "topic", "part", "msg_offset", "ts", "value"),
                   batch_id)
    records = tagged.filter("accepted").select("route", "batch_start", "id", "word")
    for route in routes:
        records.filter(F.col("route") == route).createOrReplaceTempView(route)
    intervals.createOrReplaceTempView(INTERVALS_VIEW)
    return spark.sql(routed_counts_sql(routes, stored_table))


def start_routed_sql(
    messages: DataFrame,
    sink: BatchSink,
    checkpoint: str,
    stored_table: str = "tmp",
    routes: Sequence[str] = DEFAULT_ROUTES,
    interval_seconds: int = 10,
    partitions: int | None = None,
    quarantine: BatchSink | None = None,
    preview_rows: int | None = None,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Run the routed SQL counts every ``interval_seconds``.

    Only the routed messages of a micro-batch are kept while its routes and the
    quarantine read them; the intervals come from a pass of their own. The source
    bounds the size of a micro-batch. ``partitions`` deals each one anew before
    parsing, for sources with few, large partitions; by default the source's own
    partitions stay.
    """
    stream = messages.select("topic", "part", "msg_offset", "key", "value", "ts")
    if partitions:
        stream = stream.repartition(partitions)

    def process(batch: DataFrame, batch_id: int) -> None:
        intervals = batch.select(interval_start("ts", interval_seconds).alias("batch_start")).distinct()
        cached = routed_messages(batch, interval_seconds, routes).persist()
        try:
            result = routed_batch_counts(cached, intervals, routes, stored_table, quarantine, batch_id)
            if preview_rows:
                result.show(preview_rows, truncate=False)
            sink(result, batch_id)
        finally:
            cached.unpersist()

    writer = (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": f"{interval_seconds} seconds"}))
    )
    if name:
        writer = writer.queryName(name)
    return writer.start()


def start_route_panes(
    messages: DataFrame,
    sink: BatchSink,
    checkpoint: str,
    routes: Sequence[str] = DEFAULT_ROUTES,
    pane_seconds: int = 10,
    quarantine: BatchSink | None = None,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Store (pane_start, tb, total) of accepted records per route for every micro-batch.

    Sliding route counts are summed from the stored panes
    (:func:`tessera.operators.windows.sliding_from_panes` with key ``tb``).
    """
    stream = messages.select("topic", "part", "msg_offset", "key", "value", "ts")

    def process(batch: DataFrame, batch_id: int) -> None:
        tagged = tag_records(route_by_key(batch, routes, extra=("ts",)))
        if quarantine is not None:
            cached = tagged.persist()
            try:
                quarantine(cached.filter(~F.col("accepted")).select("route", "topic", "part", "msg_offset", "ts",
                                                                    "value"), batch_id)
                sink(_route_panes(cached, pane_seconds), batch_id)
            finally:
                cached.unpersist()
        else:
            sink(_route_panes(tagged, pane_seconds), batch_id)

    writer = (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": f"{pane_seconds} seconds"}))
    )
    if name:
        writer = writer.queryName(name)
    return writer.start()


def _route_panes(tagged: DataFrame, pane_seconds: int) -> DataFrame:
    accepted = tagged.filter("accepted").select(F.col("route").alias("tb"), "ts")
    return pane_counts(accepted, ["tb"], pane_seconds, count_col="total")


def final_routed_counts(written: DataFrame, stored_table: str = "tmp") -> DataFrame:
    """One (batch_start, tb, total) per interval and label from the sink's rows.

    ``written`` carries ``batch_id`` (both batch sinks provide it). Rows
    repeated for the same batch and label (at-least-once delivery) are removed
    first. Route counts of one interval reported by several batches add
    up; the stored table's count is a snapshot, so the latest batch's value is kept.
    """
    distinct = written.dropDuplicates(["batch_id", "batch_start", "tb"])
    latest = F.max_by("total", "batch_id")
    total = F.when(F.col("tb") == stored_table, latest).otherwise(F.sum("total"))
    return distinct.groupBy("batch_start", "tb").agg(total.cast("bigint").alias("total"))
