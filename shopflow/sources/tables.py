"""Readers for the landed input tables.

Each table is one Parquet dataset under a folder; readers pin the schema
so that a scan never infers it and only the columns a query uses are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow import schemas


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in a folder of landed tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_glob(folder: str, name: str) -> str:
    """Path pattern a file stream source watches for table ``name``.

    The file source needs a directory or a pattern; the pattern matches the
    table whether it is landed as one file or as a folder of part files.
    """
    return f"{table_path(folder, name)}*"


def read_log_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Raw log messages as the collector received them."""
    return spark.read.schema(schemas.LOG_UPLOADS).parquet(table_path(folder, "log_uploads"))


def read_binlog_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Binlog entries as the change-capture client received them."""
    return spark.read.schema(schemas.BINLOG_ENTRIES).parquet(table_path(folder, "binlog_entries"))


def read_sku_info(spark: SparkSession, folder: str) -> DataFrame:
    """Product dimension."""
    return spark.read.parquet(table_path(folder, "sku_info"))


def read_base_province(spark: SparkSession, folder: str) -> DataFrame:
    """Province dimension (a fixed, small list)."""
    return spark.read.parquet(table_path(folder, "base_province"))
