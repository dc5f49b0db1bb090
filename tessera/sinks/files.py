"""File sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_new_parquet(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet to a folder that must not exist yet.

    ``errorifexists`` checks the target before any task runs, so an existing
    folder is reported and left untouched.
    """
    df.write.mode("errorifexists").parquet(path)


def write_text_lines(df: DataFrame, column: str, path: str) -> None:
    """Write one string column as text, one row per line, to a new folder."""
    df.select(column).write.mode("errorifexists").text(path)


def write_batch_table(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows under ``path/batch_id=<n>``, replacing that batch only.

    Replaying a batch after a failure rewrites its own folder instead of adding
    a second copy, so the table holds every batch exactly once. Reading ``path``
    yields a ``batch_id`` column by partition discovery.
    """
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def read_batch_table(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All batches written by :func:`write_batch_table`, with their ``batch_id``."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.option("basePath", path).parquet(path)
