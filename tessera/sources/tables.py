"""Parquet tables and catalog tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tessera.session import table_path


def read_table(
    spark: SparkSession, folder: str, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``.

    Naming the needed ``columns`` here keeps the scan's read schema narrow even
    before later projections are pushed down.
    """
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_stored_table(spark: SparkSession, name: str, location: str, fmt: str = "parquet") -> str:
    """Make ``name`` a catalog table over the files at ``location``.

    The table is external: dropping or re-pointing it never touches the files.
    An existing external table of that name is re-pointed at ``location``; a
    managed table of that name is left alone and reported as an error, since its
    data belongs to someone else.
    """
    if spark.catalog.tableExists(name):
        detail = {
            row["col_name"]: row["data_type"]
            for row in spark.sql(f"DESCRIBE TABLE EXTENDED `{name}`").collect()
        }
        kind = detail.get("Type", "")
        if kind.upper() == "VIEW" or not kind:
            spark.catalog.dropTempView(name)
        elif kind.upper() != "EXTERNAL":
            raise RuntimeError(f"table {name} exists and is {kind}; refusing to re-point it")
        else:
            current = detail.get("Location", "").replace("file:", "")
            if current.rstrip("/") != location.rstrip("/"):
                spark.sql(f"ALTER TABLE `{name}` SET LOCATION {_quoted(location)}")
            spark.sql(f"REFRESH TABLE `{name}`")
            return name
    spark.sql(f"CREATE TABLE `{name}` USING {fmt} LOCATION {_quoted(location)}")
    return name
