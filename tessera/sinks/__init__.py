"""Writers: Parquet and text folders, idempotent per-batch tables, JDBC, broker, console."""
