"""Values far outside the range that is usual for their group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.ordered import ordered_blocks, with_running_total


def quartiles(rows: DataFrame, key: str, value: str, path: str) -> DataFrame:
    """``key``, ``q1`` and ``q3``: the smallest values that a quarter and three quarters of the key's rows don't exceed.

    Exact, with every row counted. Equal values are counted before they are put in
    order, and a key of any size is spread over tasks. ``path`` is a new folder for
    the counts. ``key`` is one column without nulls.
    """
    counts = rows.groupBy(key, value).agg(F.count("*").alias("n"))
    ranked = with_running_total(ordered_blocks(counts, [key, value], path), key, value, "n", "reached")
    least = lambda quarters: F.min(F.when(4 * F.col("reached") >= quarters * F.col("total"), F.col(value)))
    return ranked.groupBy(key).agg(least(1).alias("q1"), least(3).alias("q3"))


def outside_fences(value: Column, q1: Column, q3: Column) -> Column:
    """Whether a 64-bit value lies more than 1.5 times the quartile distance below ``q1`` or above ``q3``."""
    value, q1, q3 = (x.cast("decimal(20,0)") for x in (value, q1, q3))
    reach = 3 * (q3 - q1)
    return (2 * (q1 - value) > reach) | (2 * (value - q3) > reach)
