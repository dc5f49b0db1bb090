"""Per-batch sinks for ``foreachBatch`` jobs: a callable ``(batch_df, batch_id)``."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sinks.files import write_batch_table
from tessera.sinks.jdbc import JdbcTarget, append_jdbc

BatchSink = Callable[[DataFrame, int], None]


@dataclass
class ParquetBatchSink:
    """Exactly-once table of batches: ``path/batch_id=<n>``, rewritten on replay."""

    path: str

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        write_batch_table(df, self.path, batch_id)


@dataclass
class AppendBatchSink:
    """Append-only table of batches, like a database table without a key.

    Every row carries ``batch_id``; a batch replayed after a failure is appended
    again, so readers remove repeats by batch (at-least-once delivery).
    """

    path: str

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(self.path)


@dataclass
class JdbcBatchSink:
    """Append each batch to a database table, optionally renaming and tagging columns.

    Delivery is at least once: a batch replayed after a failure is appended again.
    With ``tag_batch`` every row carries ``batch_id`` so readers can drop repeats.
    """

    target: JdbcTarget
    columns: Sequence[tuple[str, str, str | None]] = ()
    tag_batch: bool = False

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        out = df
        if self.columns:
            out = df.select(*[F.col(src).cast(t).alias(dst) if t else F.col(src).alias(dst)
                              for src, dst, t in self.columns])
        if self.tag_batch:
            out = out.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        append_jdbc(out, self.target)


def console_preview(rows: int = 10) -> BatchSink:
    """Print up to ``rows`` rows of each batch, like a stream's print step."""

    def show(df: DataFrame, batch_id: int) -> None:
        print(f"-------- batch {batch_id} --------")
        df.show(rows, truncate=False)

    return show


def fan_out(*sinks: BatchSink | None) -> BatchSink:
    """Deliver each batch to several sinks, computing it once (persisted meanwhile)."""
    active = [s for s in sinks if s is not None]

    def deliver(df: DataFrame, batch_id: int) -> None:
        if len(active) == 1:
            active[0](df, batch_id)
            return
        cached = df.persist()
        try:
            for sink in active:
                sink(cached, batch_id)
        finally:
            cached.unpersist()

    return deliver
