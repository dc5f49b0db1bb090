"""Every job whose result is stated in SQL, compared with DuckDB over the same tables."""

import math
import os

import duckdb
import pytest
from pyspark.errors import PythonException, SparkRuntimeException

FOLDERS = ["sf0.01", "odd"]


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


@pytest.fixture(scope="module", params=FOLDERS)
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    return folder, _duck(folder)


def _fails(call):
    try:
        call()
    except (SparkRuntimeException, PythonException):
        return True
    return False


def test_parquet_copy_refuses_existing_folder(spark, data_root, scratch):
    from tessera.sinks.files import write_new_parquet

    target = f"{scratch}/copy"
    df = spark.read.parquet(os.path.join(data_root, "sf0.001", "user_profiles.parquet"))
    write_new_parquet(df, target)
    before = sorted(os.listdir(target))
    with pytest.raises(Exception):
        write_new_parquet(df, target)
    assert sorted(os.listdir(target)) == before
    assert spark.read.parquet(target).schema == df.schema
