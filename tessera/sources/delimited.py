"""Comma-delimited text lines turned into tables.

No quoting and no header: a line is split at every comma with JVM split
semantics (trailing empty fields dropped). The schema is built at run time from
a list of field names, all nullable strings.
"""

from __future__ import annotations

from collections.abc import Sequence
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.numbers import strict_int
from tessera.functions.text import jvm_split, jvm_trim
from tessera.sources.quarantine import ParsedLines, split


def runtime_schema(field_names: str) -> T.StructType:
    """A schema of nullable string fields from space-separated names."""
    return T.StructType([T.StructField(name, T.StringType(), True) for name in field_names.split()])


def _field(parts: Column, index: int, trim: bool) -> Column:
    value = F.get(parts, index)
    return jvm_trim(value) if trim else value


def parse_delimited(
    lines: DataFrame,
    schema: T.StructType,
    line_col: str = "line",
    keep: Sequence[str] = ("file", "line_no"),
    trimmed: Sequence[str] = (),
    sep: str = ",",
) -> ParsedLines:
    """Map each line's leading fields onto ``schema``; short lines are quarantined.

    Field ``i`` of the line fills column ``i`` of the schema; columns named in
    ``trimmed`` lose leading and trailing characters up to U+0020. Fields beyond
    the schema are ignored. Lines with fewer fields than the schema (including
    empty lines and lines of only separators) are rejected.
    """
    parts = jvm_split(F.col(line_col), sep)
    needed = len(schema.fields)
    staged = lines.select(*keep, line_col, parts.alias("_parts"))
    ok = F.coalesce(F.size("_parts") >= needed, F.lit(False))
    tagged = staged.select(
        *keep,
        line_col,
        *[
            _field(F.col("_parts"), i, f.name in trimmed).cast(f.dataType).alias(f.name)
            for i, f in enumerate(schema.fields)
        ],
        ok.alias("_ok"),
    )
    return split(tagged, keep, schema.fieldNames(), line_col)


def parse_typed_people(
    lines: DataFrame, line_col: str = "line", keep: Sequence[str] = ("file", "line_no")
) -> ParsedLines:
    """``name, age`` lines to (name string, age bigint).

    The age text (trimmed) must be a strict 32-bit integer, then is widened to
    bigint. Short lines and bad ages are quarantined with the raw line.
    """
    parts = jvm_split(F.col(line_col), sep=",")
    tagged = lines.select(*keep, line_col, parts.alias("_parts"))
    age = strict_int(jvm_trim(F.get(F.col("_parts"), 1)), "int")
    ok = F.coalesce((F.size("_parts") >= 2) & age.isNotNull(), F.lit(False))
    tagged = tagged.select(*keep, line_col, F.get(F.col("_parts"), 0).alias("name"),
                           age.cast("bigint").alias("age"), ok.alias("_ok"))
    return split(tagged, keep, ["name", "age"], line_col)
