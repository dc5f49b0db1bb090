"""How late messages arrive, for choosing a watermark delay.

A row's lateness is how far its event time lies behind the latest event time of
the rows that arrived before it in the same topic partition (smaller offsets;
copies of one offset arrive together). A watermark delay at least that large
keeps the row.

The running maximum is computed without ever putting a whole topic partition in
one task: offsets are cut into blocks of ``block_size``; each block's maximum is
carried forward over the small per-block table, and only the running maximum
inside a block uses a window over rows. A partition holding a third of all rows
is therefore spread over its blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 65_536


def arrival_lateness(
    messages: DataFrame, block_size: int = DEFAULT_BLOCK, keep: tuple[str, ...] = ("topic",)
) -> DataFrame:
    """``keep`` columns plus ``late_us``: microseconds behind earlier arrivals (0 when in order)."""
    part_key = ["topic", "part"]
    rows = messages.select(*{*keep, *part_key}, "msg_offset", "ts").withColumn(
        "_block", F.floor(F.col("msg_offset") / F.lit(block_size)).cast("bigint")
    )
    block_max = rows.groupBy(*part_key, "_block").agg(F.max("ts").alias("_block_max"))
    before = Window.partitionBy(*part_key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carry = block_max.select(*part_key, "_block", F.max("_block_max").over(before).alias("_carry"))
    inside = Window.partitionBy(*part_key, "_block").orderBy("msg_offset").rangeBetween(Window.unboundedPreceding, -1)
    within = rows.withColumn("_prior", F.max("ts").over(inside))
    joined = within.join(carry, [*part_key, "_block"], "left")
    prior = F.greatest(F.col("_prior"), F.col("_carry"))
    late = F.greatest(F.unix_micros(prior) - F.unix_micros("ts"), F.lit(0))
    return joined.select(*keep, F.coalesce(late, F.lit(0)).cast("bigint").alias("late_us"))


def power_of_two_seconds(late_us: Column) -> Column:
    """0 for on-time rows, else the smallest power of two (in seconds) not below the lateness."""
    seconds = F.ceil(late_us / F.lit(1_000_000)).cast("bigint")
    bits = F.length(F.bin(seconds - 1))
    return (
        F.when(seconds == 0, F.lit(0))
        .when(seconds == 1, F.lit(1))
        .otherwise(F.pow(F.lit(2), bits))
        .cast("bigint")
    )


def lateness_histogram(messages: DataFrame, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """topic, late_seconds (power-of-two bucket, 0 = in order), rows."""
    late = arrival_lateness(messages, block_size)
    return late.groupBy("topic", power_of_two_seconds(F.col("late_us")).alias("late_seconds")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def offset_runs(messages: DataFrame, block_size: int = DEFAULT_BLOCK, keep: tuple[str, ...] = ("topic", "part")) -> DataFrame:
    """Unbroken runs of offsets inside blocks: ``keep`` columns, block, from_offset, to_offset, deliveries.

    Every offset between ``from_offset`` and ``to_offset`` occurs, and ``deliveries``
    counts the rows with them, copies included. A run that goes on in the next block
    is one row in each (:func:`joined_runs` puts them together), so no task holds
    more than one block of a topic partition.
    """
    key = [*keep, "block"]
    block = F.floor(F.col("msg_offset") / F.lit(block_size)).cast("bigint").alias("block")
    offsets = messages.groupBy(*keep, block, "msg_offset").agg(F.count("*").alias("_n"))
    place = F.row_number().over(Window.partitionBy(*key).orderBy("msg_offset"))
    runs = offsets.withColumn("_run", F.col("msg_offset") - place).groupBy(*key, "_run").agg(
        F.min("msg_offset").alias("from_offset"), F.max("msg_offset").alias("to_offset"), F.sum("_n").alias("deliveries"))
    return runs.drop("_run")


def joined_runs(runs: DataFrame, keep: tuple[str, ...] = ("topic", "part")) -> DataFrame:
    """Runs of :func:`offset_runs` without the borders of blocks: ``keep`` columns, from_offset, to_offset, deliveries.

    Reads one row a run and block, so a topic partition has as many rows here as
    blocks and gaps.
    """
    order = Window.partitionBy(*keep).orderBy("from_offset")
    begins = F.when(F.lag("to_offset").over(order) + 1 == F.col("from_offset"), 0).otherwise(1)
    numbered = runs.withColumn("_begins", begins).withColumn("_run", F.sum("_begins").over(order))
    return numbered.groupBy(*keep, "_run").agg(
        F.min("from_offset").alias("from_offset"), F.max("to_offset").alias("to_offset"),
        F.sum("deliveries").alias("deliveries")).drop("_run")
