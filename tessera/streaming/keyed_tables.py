"""Stored tables filled from a keyed stream: one for each message key, each message once.

The message key names the table that a record belongs to. Thousands of tables
share one folder: records are laid out by a hash of the table name and sorted by
it, so one table is read by opening one bucket and skipping the row groups of its
neighbours, and no table needs files of its own.

A broker may deliver a message again at any later time. Every batch notes the
ranges of offsets that it stored; later batches drop the messages that fall into
them. Offsets arrive nearly in order, so the ranges are few however many messages
there are, and only those near the offsets of a batch are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.operators.arrival import DEFAULT_BLOCK, offset_runs
from tessera.operators.messages import MESSAGE_ID, tag_records
from tessera.sinks.files import read_batch_table
from tessera.streaming.history import HistoryTable
from tessera.streaming.sinks import ParquetBatchSink

#: Offsets whose delivered ranges lie in one folder.
ERA_OFFSETS = 256 * DEFAULT_BLOCK

RECORDS = "table_name string, topic string, part int, msg_offset bigint, ts timestamp, id int, word string"
RANGES = "topic string, part int, block bigint, from_offset bigint, to_offset bigint"


def _era(offset: Column) -> Column:
    return F.floor(offset / F.lit(ERA_OFFSETS)).cast("bigint")


class KeyedTables:
    """The tables under ``path``; ``buckets`` must stay as it was when they were begun."""

    def __init__(self, path: str, buckets: int = 32, merge_every: int = 360):
        self.buckets = buckets
        self.records = HistoryTable(f"{path}/records", "bucket", RECORDS, merge_every, order=("table_name",))
        self.delivered = HistoryTable(f"{path}/delivered", "era", RANGES, merge_every)
        self.rejects = ParquetBatchSink(f"{path}/rejects")

    def _bucket(self, name: Column) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(self.buckets))

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        """The records of the table with exactly this name: topic, part, msg_offset, ts, id, word."""
        bucket = spark.range(1).select(self._bucket(F.lit(name))).first()[0]
        return self.records.read(spark, [bucket]).where(F.col("table_name") == name).drop("table_name", "bucket")

    def all_tables(self, spark: SparkSession) -> DataFrame:
        """The records of every table, with ``table_name``."""
        return self.records.read(spark).drop("bucket")

    def rejected(self, spark: SparkSession) -> DataFrame:
        """The quarantine: messages without a table name, and payloads that are no record."""
        return read_batch_table(spark, self.rejects.path)

    def new_messages(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The messages of a batch that no earlier batch stored, each once."""
        eras = [x[0] for x in batch.select(_era(F.col("msg_offset"))).distinct().collect()]
        known = self.delivered.before(batch.sparkSession, batch_id, eras).drop("era")
        once = batch.dropDuplicates(MESSAGE_ID).withColumn(
            "block", F.floor(F.col("msg_offset") / F.lit(DEFAULT_BLOCK)).cast("bigint"))
        m, k = once.alias("m"), known.alias("k")
        same_block = [F.col(f"m.{x}") == F.col(f"k.{x}") for x in ("topic", "part", "block")]
        within = F.col("m.msg_offset").between(F.col("k.from_offset"), F.col("k.to_offset"))
        return m.join(k, [*same_block, within], "left_anti").drop("block")

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Store one micro-batch; repeating it replaces only what it wrote."""
        tagged = tag_records(self.new_messages(batch, batch_id)).persist()
        try:
            named = F.coalesce(F.col("key") != "", F.lit(False))
            records = tagged.where(F.col("accepted") & named).withColumnRenamed("key", "table_name")
            self.records(records.select("table_name", *MESSAGE_ID, "ts", "id", "word",
                                        self._bucket(F.col("table_name")).alias("bucket")), batch_id)
            self.rejects(tagged.where(~(F.col("accepted") & named)).select(*MESSAGE_ID, "key", "value", "ts"), batch_id)
            runs = offset_runs(tagged).drop("deliveries")
            self.delivered(runs.withColumn("era", _era(F.col("from_offset"))), batch_id)
        finally:
            tagged.unpersist()


def start_keyed_tables(messages: DataFrame, tables: KeyedTables, checkpoint: str, trigger: dict | None = None,
                       name: str | None = None) -> StreamingQuery:
    """Fill ``tables`` from a keyed message stream; a new start on the same checkpoint goes on where it stopped.

    The payloads are parsed as by :func:`tessera.operators.messages.parse_records`.
    Messages whose key is null or empty, or whose payload is no record, go to the
    quarantine once.
    """
    stream = messages.select(*MESSAGE_ID, "key", "value", "ts")
    writer = stream.writeStream.foreachBatch(tables.add).option("checkpointLocation", checkpoint).trigger(
        **(trigger or {"processingTime": "1 minute"}))
    return (writer.queryName(name) if name else writer).start()
