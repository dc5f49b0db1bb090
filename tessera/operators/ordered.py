"""Neighbouring rows and running totals in groups of any size.

A window over a whole group puts the group into one task. Here rows are first stored
in blocks, each holding one range of the sort order, as many rows in one as in the
other. Windows run inside blocks, and what one block hands to the next is worked out
from a table with one row for each group and block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ordered_blocks(rows: DataFrame, by: Sequence[str], path: str) -> DataFrame:
    """``rows`` stored in the new folder ``path`` with ``block``, which rises along ``by``.

    ``by`` should tell rows apart: equal ones share a block, however many there are.
    """
    rows.repartitionByRange(*by).withColumn("block", F.spark_partition_id()).write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def with_neighbour(blocks: DataFrame, key: str, order: str, value: str, name: str, following: bool = False) -> DataFrame:
    """Add ``name``: ``value`` of the row before (or ``following``) in the same ``key`` by ``order``, null if there is none.

    ``blocks`` comes from :func:`ordered_blocks` by ``key`` and ``order``, or is a part
    of its rows. ``key`` is one column without nulls, such as a struct.
    """
    step, edge = (F.lead, F.min_by) if following else (F.lag, F.max_by)
    inside = Window.partitionBy(key, "block").orderBy(order)
    edges = blocks.groupBy(key, "block").agg(edge(value, order).alias("_edge"))
    carried = edges.select(key, "block", step("_edge").over(Window.partitionBy(key).orderBy("block")).alias("_carried"))
    joined = blocks.withColumn("_inside", step(value).over(inside)).join(carried, [key, "block"])
    return joined.withColumn(name, F.coalesce("_inside", "_carried")).drop("_inside", "_carried")


def with_running_total(blocks: DataFrame, key: str, order: str, value: str, name: str) -> DataFrame:
    """Add ``name``, the sum of ``value`` in the same ``key`` up to each row by ``order``, and ``total`` over the whole key.

    ``blocks`` and ``key`` are as in :func:`with_neighbour`; ``value`` holds no nulls.
    """
    inside = Window.partitionBy(key, "block").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    sums = blocks.groupBy(key, "block").agg(F.sum(value).alias("_sum"))
    whole = Window.partitionBy(key)
    before = F.sum("_sum").over(whole.orderBy("block").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_sum")
    carried = sums.select(key, "block", before.alias("_before"), F.sum("_sum").over(whole).alias("total"))
    joined = blocks.withColumn("_inside", F.sum(value).over(inside)).join(carried, [key, "block"])
    return joined.withColumn(name, F.col("_inside") + F.col("_before")).drop("_inside", "_before")
