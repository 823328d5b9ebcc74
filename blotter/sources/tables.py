"""The incident tables, read by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter import schema


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema (no inference, no footer sampling)."""
    declared = schema.TABLES.get(name)
    reader = spark.read.schema(declared) if declared is not None else spark.read
    return reader.parquet(table_path(tables_dir, name))
