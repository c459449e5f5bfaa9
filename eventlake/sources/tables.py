"""Parquet table scans.

Tables are plain Parquet datasets named ``<tables_dir>/<name>.parquet``. Reads are
lazy: Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one table of the landing area."""
    return spark.read.parquet(table_path(tables_dir, name))
