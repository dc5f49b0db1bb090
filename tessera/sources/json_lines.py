"""JSON-lines ingestion under a declared schema, with a quarantine.

Each input row holds one line of a JSON-lines file. A line is accepted when it is
a JSON object whose declared members, where present, hold JSON values of the
declared type (or ``null``). Undeclared members are ignored, escapes are decoded
and member names match exactly. Blank lines are skipped. Every other line goes to
the quarantine unchanged.

A line must be one whole JSON document: text after it is no part of the object,
so such a line goes to the quarantine, too. JSON parsers stop after the first
value; a line is therefore parsed as the first element of an array whose second
one is the line's hash, which comes out only when the line itself was complete.

Lines are parsed once with ``from_json`` and the declared members kept as VARIANT
(of a member that is repeated the last value counts); their types come from
``schema_of_variant``, which tells an unquoted integer (``BIGINT``) apart
from a quoted one (``STRING``), a fraction (``DECIMAL``/``DOUBLE``) or an integer
beyond 64 bits (``DECIMAL(19,0)`` and wider). All of it runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources.quarantine import ParsedLines, split

# JSON insignificant white space: space, tab, line feed and carriage return.
JSON_WHITESPACE = " \t\n\r"

# VARIANT type names a JSON value may have for each declared Spark type.
_ACCEPTED_VARIANT_TYPES = {
    T.StringType: ("STRING",),
    T.LongType: ("BIGINT",),
    T.IntegerType: ("BIGINT",),
    T.BooleanType: ("BOOLEAN",),
}


# Name of the member that holds a line's hash.
_END = "_line_hash"

# Plain JSON only, without the liberties that Spark's reader allows by default.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _with_hash(line: Column) -> Column:
    return F.concat(F.lit("["), line, F.lit(","), F.xxhash64(line).cast("string"), F.lit("]"))


def _member_ok(doc: Column, field: T.StructField) -> Column:
    accepted = _ACCEPTED_VARIANT_TYPES.get(type(field.dataType))
    if accepted is None:
        raise TypeError(f"unsupported declared type {field.dataType.simpleString()}")
    kind = F.coalesce(F.schema_of_variant(doc[field.name]), F.lit("ABSENT"))
    ok = kind.isin("ABSENT", "VOID", *accepted)
    if isinstance(field.dataType, T.IntegerType):
        value = F.try_variant_get(doc[field.name], "$", "bigint")
        ok = ok & (value.isNull() | value.between(-(2**31), 2**31 - 1))
    return ok


def _member_value(doc: Column, field: T.StructField) -> Column:
    return F.try_variant_get(doc[field.name], "$", field.dataType.simpleString()).alias(field.name)


def parse_json_lines(
    lines: DataFrame,
    schema: T.StructType,
    line_col: str = "line",
    keep: tuple[str, ...] = ("file", "line_no"),
) -> ParsedLines:
    """Split JSON lines into typed rows and a quarantine.

    ``accepted`` has the ``keep`` columns followed by the declared fields;
    ``rejected`` has the ``keep`` columns and the original line.

    Each line is parsed exactly once: the parsed document is bound to a lambda
    variable, and the verdict and the member values come out of one generator,
    which later filters cannot be pushed through (pushing a filter through a plain
    projection would repeat the parse for every use).
    """
    line = F.col(line_col)
    non_blank = lines.filter(line.isNotNull() & (F.btrim(line, F.lit(JSON_WHITESPACE)) != F.lit("")))
    # The hash is wrapped like the line, as an object, so that both fit one element type.
    wrapped = F.concat(F.lit("["), line, F.lit(',{"'), F.lit(_END), F.lit('":'), F.xxhash64(line).cast("string"), F.lit("}]"))
    members = ", ".join(f"`{f.name}` variant" for f in schema.fields)
    parsed = F.from_json(wrapped, f"array<struct<{members}, `{_END}` bigint>>", _STRICT)

    def verdict(both: Column) -> Column:
        doc = F.get(both, F.lit(0))
        ok = (F.size(both) == 2) & doc.isNotNull() & (F.get(both, F.lit(1))[_END] == F.xxhash64(line))
        for field in schema.fields:
            ok = ok & _member_ok(doc, field)
        return F.struct(F.coalesce(ok, F.lit(False)).alias("_ok"), *[_member_value(doc, f) for f in schema.fields])

    checked = F.transform(F.array(parsed), verdict)
    tagged = non_blank.select(*keep, line_col, F.inline(checked))
    return split(tagged, keep, schema.fieldNames(), line_col)


def infer_json_schema(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Infer one merged schema over all JSON documents in ``line_col``.

    A distributed aggregate (``schema_of_variant_agg``) merges the per-line
    schemas; lines that are not one whole JSON document, or repeat a member of an
    object, are counted as corrupt. One row:
    ``schema`` (a DDL-like type string), ``documents`` and ``corrupt_lines``.
    """
    line = F.col(line_col)
    both = F.try_parse_json(_with_hash(line))
    whole = F.try_variant_get(both, "$[1]", "bigint") == F.xxhash64(line)
    doc = F.when(whole, F.try_variant_get(both, "$[0]", "variant"))
    non_blank = F.btrim(line, F.lit(JSON_WHITESPACE)) != F.lit("")
    return lines.filter(line.isNotNull() & non_blank).agg(
        F.schema_of_variant_agg(doc).alias("schema"),
        F.count(doc).alias("documents"),
        F.count_if(doc.isNull()).alias("corrupt_lines"),
    )
