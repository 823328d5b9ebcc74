"""Cutting lineage: tables written to the shared checkpoint folder and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame

from blotter.config import fresh_work_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and return the written table.

    Later steps read the files, so a lost executor costs a re-read instead of a recomputation.
    """
    path = fresh_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def task_count(df: DataFrame) -> int:
    """Shuffle partitions configured on the session, the unit for spreading work over tasks."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
