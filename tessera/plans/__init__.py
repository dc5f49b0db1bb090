"""Ready-made jobs over a folder of Parquet tables.

Every job is a function ``(spark, folder) -> DataFrame``; ``folder`` holds one
``<table>.parquet`` per input table. Where a job's result can be stated in plain
SQL, the module keeps that SQL beside it as a constant (DuckDB dialect, over
views named like the tables); the test suite compares the two.
"""
