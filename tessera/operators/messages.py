"""Broker messages: values, routing by key, record parsing and encoding.

A keyed message names its target table in the key; the value is a record
``<id>,<word>``. Routing is an exact, case-sensitive key match. Parsing splits
the value at commas (trailing empty fields dropped): two fields give
``(id, word)`` with a strict 32-bit id; any other field count falls back to
``(1, whole value)``. A two-field value whose id is not a strict integer, or a
NULL value, cannot be parsed; it is quarantined, or fails the job in strict mode.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.numbers import strict_int
from tessera.functions.text import jvm_split, tokens

# The named tables the keyed stream is routed into.
DEFAULT_ROUTES = ("tb1", "tb2")

MESSAGE_ID = ("topic", "part", "msg_offset")


def message_values(messages: DataFrame, ident: Sequence[str] = MESSAGE_ID) -> DataFrame:
    """Drop the key: the identifying columns and the value, unchanged."""
    return messages.select(*ident, F.col("value").cast("string").alias("value"))


def route_by_key(
    messages: DataFrame, routes: Sequence[str] = DEFAULT_ROUTES, ident: Sequence[str] = MESSAGE_ID,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Messages whose key equals one of ``routes`` exactly, tagged with that route.

    The predicate is a plain ``IN`` list, so a Parquet scan prunes row groups by it.
    """
    return messages.filter(F.col("key").isin(list(routes))).select(
        F.col("key").alias("route"), *ident, *extra, "value"
    )


def _record_columns(value: Column) -> tuple[Column, Column, Column]:
    """(accepted, id, word) for a payload."""
    parts = jvm_split(value, ",")
    two = F.size(parts) == 2
    parsed_id = strict_int(F.get(parts, 0), "int")
    accepted = value.isNotNull() & (~two | parsed_id.isNotNull())
    record_id = F.when(two, parsed_id).otherwise(F.lit(1))
    word = F.when(two, F.get(parts, 1)).otherwise(value)
    return F.coalesce(accepted, F.lit(False)), record_id, word


def tag_records(routed: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``accepted``, ``id`` and ``word`` to routed messages, keeping all columns."""
    accepted, record_id, word = _record_columns(F.col(value_col))
    return routed.select("*", accepted.alias("accepted"), record_id.alias("id"), word.alias("word"))


def parse_records(routed: DataFrame, ident: Sequence[str] = ("route", *MESSAGE_ID)) -> DataFrame:
    """Accepted records: the ``ident`` columns, ``id`` (int) and ``word``."""
    tagged = tag_records(routed)
    return tagged.filter("accepted").select(*ident, "id", "word")


def record_rejects(routed: DataFrame, ident: Sequence[str] = ("route", *MESSAGE_ID)) -> DataFrame:
    """The quarantine of :func:`parse_records`: routed rows it cannot parse, unchanged."""
    tagged = tag_records(routed)
    return tagged.filter(~F.col("accepted")).select(*ident, "value")


def parse_records_strict(routed: DataFrame, ident: Sequence[str] = ("route", *MESSAGE_ID)) -> DataFrame:
    """As :func:`parse_records`, but any unparseable payload fails the job.

    The check is a filter over every routed row, so it runs even when a later
    step only counts rows and needs neither ``id`` nor ``word``.
    """
    tagged = tag_records(routed)
    checked = tagged.filter(
        F.when(
            F.col("accepted"), F.lit(True)
        ).otherwise(F.raise_error(F.concat(F.lit("unparseable record payload: "),
                                             F.coalesce(F.col("value"), F.lit("NULL")))).cast("boolean"))
    )
    return checked.select(*ident, "id", "word")


def encode_keyed_records(
    records: DataFrame, table_name: str, id_col: str = "id", word_col: str = "word"
) -> tuple[DataFrame, DataFrame]:
    """Records to keyed messages (key = table name, value = ``id,word``).

    Returns (messages, rejected): rows with a NULL id or word are rejected, since
    string concatenation would otherwise silently lose them.
    """
    complete = F.col(id_col).isNotNull() & F.col(word_col).isNotNull()
    messages = records.filter(complete).select(
        F.lit(table_name).alias("key"),
        F.concat(F.col(id_col).cast("string"), F.lit(","), F.col(word_col)).alias("value"),
    )
    rejected = records.filter(~complete)
    return messages, rejected


def encode_text_messages(lines: DataFrame, text_col: str = "line", keep: Sequence[str] = ("file", "line_no")) -> DataFrame:
    """Each line as an unkeyed message: its tokens joined by single spaces.

    Trailing spaces vanish, leading and doubled spaces stay, and a line with no
    tokens gives an empty value; tokenising the value again gives the same tokens.
    """
    return lines.select(
        *keep,
        F.lit(None).cast("string").alias("key"),
        F.array_join(tokens(F.col(text_col)), " ").alias("value"),
    )
