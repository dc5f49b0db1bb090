"""Appending rows to a database table over JDBC.

Rows are appended in bulk (``batchsize`` rows per insert batch, one connection per
partition, at most ``max_connections`` partitions). Nothing is updated or
de-duplicated, and an insert error fails the write. Spark retries failed tasks,
so delivery is at least once; tag rows with their batch to remove repeats.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass
class JdbcTarget:
    url: str
    table: str
    user: str | None = None
    password: str | None = None
    driver: str | None = None
    batch_size: int = 1000
    max_connections: int = 8
    column_types: str | None = None
    extra: dict[str, str] = field(default_factory=dict)

    def options(self) -> dict[str, str]:
        opts = {
            "url": self.url,
            "dbtable": self.table,
            "batchsize": str(self.batch_size),
            "numPartitions": str(self.max_connections),
        }
        if self.user is not None:
            opts["user"] = self.user
        if self.password is not None:
            opts["password"] = self.password
        if self.driver is not None:
            opts["driver"] = self.driver
        if self.column_types is not None:
            opts["createTableColumnTypes"] = self.column_types
        opts.update(self.extra)
        return opts


def append_jdbc(df: DataFrame, target: JdbcTarget) -> None:
    """Append all rows of ``df`` to ``target.table``.

    Rows are dealt to the connections by a shuffle of their own; the writer would
    otherwise run the steps before it in as few tasks as there are connections.
    """
    df.repartition(target.max_connections).write.format("jdbc").options(**target.options()).mode("append").save()


def read_jdbc(spark: SparkSession, target: JdbcTarget) -> DataFrame:
    """Read ``target.table`` back, for checking what a job appended."""
    opts = {k: v for k, v in target.options().items() if k not in ("batchsize", "numPartitions", "createTableColumnTypes")}
    return spark.read.format("jdbc").options(**opts).load()
