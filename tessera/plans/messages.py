"""Jobs over the message tables: words of text messages, routed keyed records,
the stored table ``tmp`` and message encoding.

``text_messages`` holds unkeyed text lines, ``keyed_messages`` holds records
``<id>,<word>`` keyed by target table name; both carry ``topic, part,
msg_offset`` to identify each delivery, and a message delivered twice is two rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import messages as msg
from tessera.operators.arrival import joined_runs, offset_runs
from tessera.operators.tables import distinct_union, labelled_count
from tessera.operators.words import count_words, tokenize
from tessera.session import run_folder, table_path
from tessera.sinks.messages import publish
from tessera.sources.quarantine import split, write_split
from tessera.sources.tables import read_table, register_stored_table

# Name under which the stored (id, word) table is registered in the catalog.
STORED_TABLE = "tmp"


def _text(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    return read_table(spark, folder, "text_messages", list(cols))


def _keyed(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    return read_table(spark, folder, "keyed_messages", list(cols))


def tokenize_messages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per word of every text message: topic, part, msg_offset, pos, word."""
    return tokenize(_text(spark, folder, "topic", "part", "msg_offset", "value"), "value",
                    keep=("topic", "part", "msg_offset"))


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every word over all text messages: word, number."""
    return count_words(_text(spark, folder, "value"), "value")


def word_count_by_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Word occurrences per topic: topic, word, number."""
    return count_words(_text(spark, folder, "topic", "value"), "value", by=("topic",))


def key_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per exact key (NULL keys form one group): key, number.

    Sizes the routes and shows hot keys; the count is combined per map task
    before the shuffle, so a hot key costs one row per task.
    """
    return _keyed(spark, folder, "key").groupBy("key").agg(F.count(F.lit(1)).alias("number"))


def message_values(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed messages without their key: topic, part, msg_offset, value."""
    return msg.message_values(_keyed(spark, folder, "topic", "part", "msg_offset", "value"))


def delivered_offset_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Offset ranges of both message tables that arrived, to find lost messages and read them again.

    Returns source, topic, part, from_offset, to_offset, deliveries: every offset of
    a range arrived, and the next one on either side did not.
    """
    columns = ("topic", "part", "msg_offset")
    both = [rows(spark, folder, *columns).withColumn("source", F.lit(name))
            for name, rows in (("keyed_messages", _keyed), ("text_messages", _text))]
    key = ("source", "topic", "part")
    return joined_runs(offset_runs(both[0].unionByName(both[1]), keep=key), key)


def keyed_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word count over keyed payloads read as text lines: word, number."""
    return count_words(_keyed(spark, folder, "value"), "value")


def _routed(spark: SparkSession, folder: str) -> DataFrame:
    return msg.route_by_key(_keyed(spark, folder, "topic", "part", "msg_offset", "key", "value"))


def route_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Messages keyed exactly tb1 or tb2: route, topic, part, msg_offset, value."""
    return _routed(spark, folder)


def parse_records(spark: SparkSession, folder: str) -> DataFrame:
    """Routed payloads parsed to records: route, topic, part, msg_offset, id, word.

    Records and rejected payloads are stored in one pass, split by verdict; the
    rejects stay in the job's folder under ``_ok=false``.
    """
    tagged = msg.tag_records(_routed(spark, folder)).withColumnRenamed("accepted", "_ok")
    keep, fields = ["route", *msg.MESSAGE_ID], ["id", "word"]
    parsed = split(tagged, keep, fields, "value")
    return write_split(parsed, run_folder(spark, "parse-records"), keep, fields, "value").accepted


def parse_record_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine of record parsing: route, topic, part, msg_offset, value."""
    return msg.record_rejects(_routed(spark, folder))


def parse_records_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Record parsing that fails the whole job on any unparseable routed payload."""
    return msg.parse_records_strict(_routed(spark, folder))


def route_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records per route and word: route, word, number."""
    records = msg.parse_records(_routed(spark, folder))
    return records.groupBy("route", "word").agg(F.count(F.lit(1)).alias("number"))


def route_id_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records per route and id: route, id, number."""
    records = msg.parse_records(_routed(spark, folder))
    return records.groupBy("route", "id").agg(F.count(F.lit(1)).alias("number"))


def register_tmp(spark: SparkSession, folder: str) -> str:
    """Register the stored records table of ``folder`` in the catalog as ``tmp``."""
    return register_stored_table(spark, STORED_TABLE, table_path(folder, "tmp_records"))


def stored_table_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of catalog table tmp, resolved by name: total."""
    register_tmp(spark, folder)
    return spark.sql(f"SELECT count(*) AS total FROM {STORED_TABLE}")


def route_totals_union(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted records of tb1 and tb2 and the rows of tmp: tb, total (three rows).

    Both route counts come from one pass over the keyed messages; a route with
    no records still reports 0.
    """
    register_tmp(spark, folder)
    records = msg.parse_records(_routed(spark, folder), ident=("route",))
    both = records.agg(
        *[F.count_if(F.col("route") == r).alias(r) for r in msg.DEFAULT_ROUTES]
    ).select(F.explode(F.array(*[F.struct(F.lit(r).alias("tb"), F.col(r).alias("total"))
                                 for r in msg.DEFAULT_ROUTES])).alias("_r")).select("_r.tb", "_r.total")
    return distinct_union([both, labelled_count(spark.table(STORED_TABLE), STORED_TABLE)])


def encode_keyed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Publish stored records as keyed messages (key tmp, value ``id,word``): key, value.

    Rows with a NULL field are rejected before encoding. The messages are written
    to a new message folder and read back.
    """
    records = read_table(spark, folder, "tmp_records", ["id", "word"])
    messages, _ = msg.encode_keyed_records(records, STORED_TABLE)
    target = run_folder(spark, "keyed-records")
    publish(messages, target)
    return spark.read.parquet(target)


def encode_text_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Publish corpus lines as unkeyed messages of their tokens: file, line_no, key, value."""
    lines = read_table(spark, folder, "corpus_text", ["file", "line_no", "line"])
    messages = msg.encode_text_messages(lines)
    target = run_folder(spark, "text-messages")
    messages.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


# Expected results as SQL (DuckDB) for the jobs above, over views named like the tables.

# SQL (DuckDB) forms of the single-space token list and the comma field list.
TOKENS_SQL_EXPR = (
    "CASE WHEN {c} = '' THEN [''] WHEN rtrim({c}, ' ') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim({c}, ' '), ' ') END"
)
FIELDS_SQL_EXPR = (
    "CASE WHEN {c} = '' THEN [''] WHEN rtrim({c}, ',') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim({c}, ','), ',') END"
)

WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS number
FROM (SELECT unnest({TOKENS_SQL_EXPR.format(c='value')}) AS word FROM text_messages)
GROUP BY word
"""

TOKENIZE_MESSAGES_SQL = f"""
SELECT topic, part, msg_offset, (generate_subscripts(t, 1) - 1)::INTEGER AS pos, unnest(t) AS word
FROM (SELECT topic, part, msg_offset, {TOKENS_SQL_EXPR.format(c='value')} AS t FROM text_messages)
"""

WORD_COUNT_BY_TOPIC_SQL = f"""
SELECT topic, word, count(*)::BIGINT AS number
FROM (SELECT topic, unnest({TOKENS_SQL_EXPR.format(c='value')}) AS word FROM text_messages)
GROUP BY topic, word
"""

KEY_COUNTS_SQL = "SELECT key, count(*)::BIGINT AS number FROM keyed_messages GROUP BY key"

MESSAGE_VALUES_SQL = "SELECT topic, part, msg_offset, value FROM keyed_messages"

KEYED_WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS number
FROM (SELECT unnest({TOKENS_SQL_EXPR.format(c='value')}) AS word FROM keyed_messages)
GROUP BY word
"""

ROUTE_BY_KEY_SQL = """
SELECT key AS route, topic, part, msg_offset, value FROM keyed_messages WHERE key IN ('tb1', 'tb2')
"""

_TAGGED_RECORDS = f"""
WITH routed AS (
  SELECT key AS route, topic, part, msg_offset, value, {FIELDS_SQL_EXPR.format(c='value')} AS f
  FROM keyed_messages WHERE key IN ('tb1', 'tb2')
), tagged AS (
  SELECT *, len(f) = 2 AS two,
         CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS pid
  FROM routed
), records AS (
  SELECT route, topic, part, msg_offset, value,
         value IS NOT NULL AND (NOT two OR pid IS NOT NULL) AS accepted,
         CASE WHEN two THEN pid ELSE 1 END AS id,
         CASE WHEN two THEN f[2] ELSE value END AS word
  FROM tagged
)
"""

PARSE_RECORDS_SQL = _TAGGED_RECORDS + """
SELECT route, topic, part, msg_offset, id, word FROM records WHERE accepted
"""

PARSE_RECORD_REJECTS_SQL = _TAGGED_RECORDS + """
SELECT route, topic, part, msg_offset, value FROM records WHERE NOT accepted
"""

ROUTE_WORD_COUNTS_SQL = _TAGGED_RECORDS + """
SELECT route, word, count(*)::BIGINT AS number FROM records WHERE accepted GROUP BY route, word
"""

ROUTE_ID_COUNTS_SQL = _TAGGED_RECORDS + """
SELECT route, id, count(*)::BIGINT AS number FROM records WHERE accepted GROUP BY route, id
"""

ROUTE_TOTALS_UNION_SQL = _TAGGED_RECORDS + """
SELECT 'tb1' AS tb, count(*) FILTER (WHERE route = 'tb1' AND accepted)::BIGINT AS total FROM records
UNION SELECT 'tb2', count(*) FILTER (WHERE route = 'tb2' AND accepted)::BIGINT FROM records
UNION SELECT 'tmp', count(*)::BIGINT FROM tmp_records
"""

STORED_TABLE_COUNT_SQL = "SELECT count(*)::BIGINT AS total FROM tmp_records"

ENCODE_KEYED_RECORDS_SQL = """
SELECT 'tmp' AS key, CAST(id AS VARCHAR) || ',' || word AS value
FROM tmp_records WHERE id IS NOT NULL AND word IS NOT NULL
"""

ENCODE_TEXT_MESSAGES_SQL = f"""
SELECT file, line_no, NULL::VARCHAR AS key, array_to_string({TOKENS_SQL_EXPR.format(c='line')}, ' ') AS value
FROM corpus_text
"""

DELIVERED_OFFSET_RANGES_SQL = """
WITH offsets AS (
  SELECT source, topic, part, msg_offset, count(*) AS n
  FROM (SELECT 'keyed_messages' AS source, topic, part, msg_offset FROM keyed_messages
        UNION ALL SELECT 'text_messages', topic, part, msg_offset FROM text_messages)
  GROUP BY ALL
), runs AS (
  SELECT *, msg_offset - row_number() OVER (PARTITION BY source, topic, part ORDER BY msg_offset) AS run FROM offsets
)
SELECT source, topic, part, min(msg_offset) AS from_offset, max(msg_offset) AS to_offset, sum(n)::BIGINT AS deliveries
FROM runs GROUP BY source, topic, part, run
"""
