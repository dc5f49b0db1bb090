"""Tables that a stream adds to in every micro-batch and reads back by one column.

A job that runs every few seconds writes thousands of small folders a day. Such a
table keeps the batches of the current group as they were written and merges each
group once the next one begins, so that a reader opens few folders however long
the stream has run::

    recent/group=<g>/batch_id=<n>/<by>=<value>/   one folder a batch
    merged/<by>=<value>/group=<g>/                one folder a group

Merging happens inside the first batch of the next group and depends on batch
numbers only. A batch that is replayed after a failure replaces its own folder and
repeats the same merge. The recent folders of merged groups are no longer read;
a lifecycle rule of the storage can expire them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """The existing files and folders that match a glob pattern, on any storage that Spark reads."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return [x.getPath().toString() for x in found or ()]


@dataclass
class HistoryTable:
    """Exactly-once table of micro-batches, read by the values of column ``by``.

    ``schema`` names the columns besides ``by`` (a bigint). ``merge_every`` batches
    form a group. ``combine`` may add up rows when a group is merged; it takes and
    returns all columns. ``order`` sorts the rows of each file, so that a filter on
    those columns skips row groups.
    """

    path: str
    by: str
    schema: str
    merge_every: int = 360
    combine: Callable[[DataFrame], DataFrame] | None = None
    order: Sequence[str] = ()

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch, after merging the group before it if it begins a new one."""
        group, place = divmod(batch_id, self.merge_every)
        if group and not place:
            self._merge(df.sparkSession, group - 1)
        self._laid_out(df).write.partitionBy(self.by).mode("overwrite").parquet(
            f"{self.path}/recent/group={group}/batch_id={batch_id}")

    def before(self, spark: SparkSession, batch_id: int, values: Iterable[int]) -> DataFrame:
        """The rows of all batches before ``batch_id`` whose ``by`` is among ``values``."""
        return self._read(spark, max(0, batch_id - 1) // self.merge_every, values, batch_id)

    def read(self, spark: SparkSession, values: Iterable[int] | None = None) -> DataFrame:
        """All rows, or those whose ``by`` is among ``values``."""
        groups = [int(x.rpartition("=")[2]) for x in matching_paths(spark, f"{self.path}/recent/group=*")]
        return self._read(spark, max(groups, default=0), values)

    def _read(self, spark: SparkSession, group: int, values: Iterable[int] | None, before: int | None = None) -> DataFrame:
        """Merged rows of the groups before ``group`` and the batches of that group, from the folders of ``values`` only."""
        places = "*" if values is None else "{%s}" % ",".join(map(str, sorted({-1, *values})))
        merged, recent = f"{self.path}/merged", f"{self.path}/recent/group={group}"
        old = self._open(spark, merged, f"{merged}/{self.by}={places}", "group").where(F.col("group") < group)
        new = self._open(spark, recent, f"{recent}/batch_id=*/{self.by}={places}", "batch_id")
        if before is not None:
            new = new.where(F.col("batch_id") < before)
        return old.drop("group").unionByName(new.drop("batch_id"))

    def _open(self, spark: SparkSession, base: str, pattern: str, extra: str) -> DataFrame:
        schema, paths = f"{self.schema}, {self.by} bigint, {extra} bigint", matching_paths(spark, pattern)
        if not paths:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).option("basePath", base).parquet(*paths)

    def _merge(self, spark: SparkSession, group: int) -> None:
        recent = f"{self.path}/recent/group={group}"
        rows = self._open(spark, recent, f"{recent}/batch_id=*/{self.by}=*", "batch_id").drop("batch_id")
        rows = self.combine(rows) if self.combine else rows
        self._laid_out(rows).withColumn("group", F.lit(group)).write.partitionBy(self.by, "group").mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").parquet(f"{self.path}/merged")

    def _laid_out(self, df: DataFrame) -> DataFrame:
        """Few files for each value of ``by``; adaptive execution splits a value that holds many rows."""
        dealt = df.hint("rebalance", self.by)
        return dealt.sortWithinPartitions(self.by, *self.order) if self.order else dealt
