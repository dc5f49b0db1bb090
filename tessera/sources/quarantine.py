"""Accepted rows and their quarantine, from one parse of the input lines."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class ParsedLines:
    """Accepted rows (declared columns) and quarantined lines (the raw line).

    ``tagged`` holds every considered line once, with the verdict ``_ok``, the
    declared columns and the raw line: what :func:`write_split` stores.
    """

    accepted: DataFrame
    rejected: DataFrame
    tagged: DataFrame | None = None


def split(tagged: DataFrame, keep: Sequence[str], fields: Sequence[str], line_col: str = "line") -> ParsedLines:
    """Accepted and rejected views of rows carrying a boolean ``_ok`` verdict."""
    ok = F.col("_ok")
    return ParsedLines(
        tagged.filter(ok).select(*keep, *fields),
        tagged.filter(~ok).select(*keep, line_col),
        tagged,
    )


def write_split(parsed: ParsedLines, target: str, keep: Sequence[str], fields: Sequence[str],
                line_col: str = "line") -> ParsedLines:
    """Store accepted rows and the quarantine in one pass over the input, then read both back.

    ``target`` (a new folder) gets ``_ok=true`` (accepted rows, declared columns)
    and ``_ok=false`` (the quarantine: raw lines). Each line is parsed once,
    however many consumers read the two tables afterwards.
    """
    ok = F.col("_ok")
    stored = parsed.tagged.select(
        *keep,
        *[F.when(ok, F.col(f)).alias(f) for f in fields],
        F.when(~ok, F.col(line_col)).alias(line_col),
        ok,
    )
    stored.write.mode("errorifexists").partitionBy("_ok").parquet(target)
    back = parsed.tagged.sparkSession.read.schema(stored.schema).parquet(target)
    return split(back, keep, fields, line_col)
