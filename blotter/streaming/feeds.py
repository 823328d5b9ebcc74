"""Streaming sources and the shared run helper."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def file_stream(
    spark: SparkSession,
    folder: str,
    declared: T.StructType,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming read of the Parquet files landing in ``folder`` (optionally one name pattern)."""
    reader = spark.readStream.schema(declared)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def run_batches(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool = True,
    name: str | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Run ``handle`` on every micro-batch; with ``available_now`` stop once the backlog is done.

    Without ``available_now`` the query keeps running, one micro-batch per
    ``interval`` (e.g. ``"1 minute"``) or as fast as data lands.

    Progress is kept in ``checkpoint``; a restarted query resumes after the
    last committed batch, and a batch interrupted mid-way is handed to
    ``handle`` again, which must therefore be idempotent.
    """
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
