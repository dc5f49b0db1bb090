"""Readers for JSON-lines and text files on storage.

The table-based readers (:mod:`tessera.sources.json_lines`,
:mod:`tessera.sources.delimited`) work on rows that already hold one line each;
these start from files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources.quarantine import ParsedLines

CORRUPT_COLUMN = "_corrupt_record"


def read_json_files(spark: SparkSession, path: str, schema: T.StructType | None = None) -> ParsedLines | DataFrame:
    """JSON-lines files under ``path``.

    With a declared ``schema`` no inference pass runs; lines Spark cannot read
    under it go to ``rejected`` (file name and raw line) through the reader's
    corrupt-record column. Spark's JSON reader renders a number in a string
    field as text; use :func:`tessera.sources.json_lines.parse_json_lines` on
    :func:`read_text_lines` output for type-exact member checks. Without a schema
    the inferred table is returned (fields sorted by name, integers as bigint).
    """
    if schema is None:
        return spark.read.json(path)
    with_corrupt = T.StructType([*schema.fields, T.StructField(CORRUPT_COLUMN, T.StringType(), True)])
    lines = read_text_lines(spark, path).filter(F.btrim("line", F.lit(" \t\r\n")) != F.lit(""))
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN}
    parsed = lines.select("file", "line", F.inline(F.array(F.from_json("line", with_corrupt, options))))
    bad = F.col(CORRUPT_COLUMN).isNotNull()
    accepted = parsed.filter(~bad).select("file", *schema.fieldNames())
    rejected = parsed.filter(bad).select("file", "line")
    return ParsedLines(accepted, rejected)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files under ``path``: file, line."""
    return spark.read.text(path).select(F.input_file_name().alias("file"), F.col("value").alias("line"))
