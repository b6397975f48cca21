"""Read the input tables of a tables folder (one Parquet file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "log_files", "support_logs", "support_tickets", "ticket_rows",
    "object_events", "load_routes", "ingest_cursor",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Scan ``<tables_dir>/<name>.parquet``; ``columns`` prunes the read schema."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df
