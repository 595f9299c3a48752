"""Named input tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "order_docs",
    "inbox_files",
    "archive_ledger",
    "listing_pages",
    "order_links",
    "fetches",
    "request_sheets",
    "runs",
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` (``<base_dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(base_dir, name))


def table_schema(spark: SparkSession, base_dir: str, name: str):
    """Schema of a stored table, for readers that need it fixed (streams)."""
    return read_table(spark, base_dir, name).schema
