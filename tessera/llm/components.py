"""Connected components of a link table, in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import run_folder


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` under the shared folder and read it back, which cuts its lineage."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: columns ``id, component``.

    ``links`` has two integer columns ``a, b``. Each pass points the larger
    neighbours of every id at its smallest neighbour and then the smaller ones,
    until every id hangs directly on the smallest of its component; the number
    of passes grows with the logarithm of the longest chain. Every pass writes
    its links to the shared folder, so lost executors cost one pass. Ids
    without links do not appear.
    """
    run = run_folder(spark, "components")
    current = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    current, before = stored(current, f"{run}/0"), None
    step = 0
    while True:
        state = tuple(current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before or not state[0]:
            break
        before, step = state, step + 1
        both = current.union(current.select("b", "a"))
        least = both.groupBy(F.col("a").alias("u")).agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.where("b > a").join(least, F.col("a") == F.col("u")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        small = large.groupBy(F.col("a").alias("u")).agg(F.min("b").alias("m"))
        joined = large.join(small, F.col("a") == F.col("u"))
        pointed = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(small.select("u", "m"))
        current = stored(pointed.where("a <> b").distinct(), f"{run}/{step}")
    return current.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("component"))
