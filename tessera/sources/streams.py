"""Streaming sources with one normalised message shape.

Every message stream is presented as ``topic, part, msg_offset, key, value, ts``
(strings for key and value, ``ts`` a timestamp), whatever its transport:

* :func:`kafka_stream` - a broker subscription (consumer group or direct);
* :func:`socket_stream` - a line stream read as a TCP client (cannot replay
  after a failure, so it offers at-most-once input);
* :func:`replay_stream` - a folder of Parquet files holding stored messages,
  replayed in file order; it is replayable, so checkpointed jobs restart exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

MESSAGE_SCHEMA = "topic string, part int, msg_offset bigint, key string, value string, ts timestamp"
MESSAGE_COLUMNS = ("topic", "part", "msg_offset", "key", "value", "ts")

# Historic protocol spelling still found in cluster configurations, and its name in Apache Kafka.
_PROTOCOL_ALIASES = {"PLAINTEXTSASL": "SASL_PLAINTEXT"}


def parse_topics(topics: str | Iterable[str]) -> list[str]:
    """Comma-separated (or listed) topic names, blanks removed, each name once, order kept."""
    names = topics.split(",") if isinstance(topics, str) else list(topics)
    seen: dict[str, None] = {}
    for name in names:
        name = name.strip()
        if name:
            seen.setdefault(name, None)
    if not seen:
        raise ValueError("no topic given")
    return list(seen)


def security_options(protocol: str | None) -> dict[str, str]:
    if not protocol:
        return {}
    return {"kafka.security.protocol": _PROTOCOL_ALIASES.get(protocol.upper(), protocol.upper())}


def kafka_options(
    brokers: str,
    topics: str | Iterable[str],
    group_id: str | None = None,
    security_protocol: str | None = None,
    starting_offsets: str = "latest",
    readers: int | None = None,
    max_messages: int | None = None,
    extra: dict[str, str] | None = None,
) -> dict[str, str]:
    """Options for ``readStream.format("kafka")``.

    ``group_id`` gives a consumer-group subscription; without it the reader
    assigns offsets itself (direct mode). ``readers`` asks for at least that many
    input partitions, the counterpart of receiver threads per topic.
    ``max_messages`` bounds a micro-batch; later messages wait for the next one.
    """
    opts = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": ",".join(parse_topics(topics)),
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }
    if group_id:
        opts["kafka.group.id"] = group_id
    if readers:
        opts["minPartitions"] = str(readers)
    if max_messages:
        opts["maxOffsetsPerTrigger"] = str(max_messages)
    opts.update(security_options(security_protocol))
    opts.update(extra or {})
    return opts


def normalise_kafka(raw: DataFrame) -> DataFrame:
    """Broker rows to the message shape: binary key and value decoded as UTF-8."""
    return raw.select(
        F.col("topic"),
        F.col("partition").alias("part"),
        F.col("offset").alias("msg_offset"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("ts"),
    )


def kafka_stream(spark: SparkSession, **options) -> DataFrame:
    """A broker subscription as a message stream; see :func:`kafka_options`."""
    raw = spark.readStream.format("kafka").options(**kafka_options(**options)).load()
    return normalise_kafka(raw)


def socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP server as messages (NULL key, arrival time as ``ts``)."""
    raw = (
        spark.readStream.format("socket")
        .option("host", host)
        .option("port", str(port))
        .option("includeTimestamp", "true")
        .load()
    )
    return raw.select(
        F.lit("socket").alias("topic"),
        F.lit(0).alias("part"),
        F.lit(None).cast("bigint").alias("msg_offset"),
        F.lit(None).cast("string").alias("key"),
        F.col("value"),
        F.col("timestamp").alias("ts"),
    )


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def replay_stream(
    spark: SparkSession, path: str, schema: str = MESSAGE_SCHEMA, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stored messages at ``path`` (a Parquet file or folder) as a stream.

    New files dropped into a folder are picked up by later micro-batches.
    ``max_files_per_trigger`` bounds the size of each micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_directory(spark, path):
        return reader.parquet(path)
    parent, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(parent or "/")


def arrival_slices(messages: DataFrame, slices: int, column: str = "slice") -> DataFrame:
    """Number the messages 0 to ``slices - 1`` in arrival order.

    Offsets give the order within a topic partition; each partition is cut at the
    same shares of its offsets, so a slice holds what arrived at about one time.
    """
    part = ["topic", "part"]
    span = messages.groupBy(*part).agg(F.min("msg_offset").alias("_low"), F.max("msg_offset").alias("_high"))
    place = (F.col("msg_offset") - F.col("_low")) * slices / (F.col("_high") - F.col("_low") + 1)
    return messages.join(span, part).withColumn(column, F.floor(place).cast("int")).drop("_low", "_high")


def replay_in_slices(
    spark: SparkSession, messages: DataFrame, folder: str, start: Callable[[DataFrame, str], StreamingQuery],
    slices: int = 3, max_files_per_trigger: int | None = None,
) -> None:
    """Stream ``messages`` in arrival order, stopping the query after each slice.

    Each slice is appended to the source folder, and ``start(stream, checkpoint)``
    starts the query again on the same checkpoint; it must end by itself when it
    has read what there is. Everything is written by Spark under ``folder``.
    """
    arrival_slices(messages, slices).write.partitionBy("slice").parquet(f"{folder}/slices")
    arrived = spark.read.schema(f"{MESSAGE_SCHEMA}, slice int").parquet(f"{folder}/slices")
    for number in range(slices):
        arrived.where(F.col("slice") == number).drop("slice").write.mode("append").parquet(f"{folder}/source")
        stream = replay_stream(spark, f"{folder}/source", max_files_per_trigger=max_files_per_trigger)
        start(stream, f"{folder}/checkpoint").awaitTermination()


def heartbeat_stream(spark: SparkSession, rows_per_second: int = 1) -> DataFrame:
    """Keyless, valueless messages stamped with the current time, ``rows_per_second`` of them.

    Unioned with a keyed stream, it gives every interval at least one message,
    so per-interval jobs report intervals in which nothing arrived (routes then
    count 0). Its key is NULL, so it never matches a route and never counts.
    """
    rate = spark.readStream.format("rate").option("rowsPerSecond", str(rows_per_second)).load()
    return rate.select(
        F.lit("heartbeat").alias("topic"),
        F.lit(0).alias("part"),
        F.col("value").alias("msg_offset"),
        F.lit(None).cast("string").alias("key"),
        F.lit(None).cast("string").alias("value"),
        F.col("timestamp").alias("ts"),
    )
