"""Streaming maintenance of the clean incident table and of corrections to it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter import schema
from blotter.plans.storage import apply_updates, ensure_store
from blotter.streaming.feeds import run_batches

UPSERT_COLUMNS = ["id", "updated_on", "op", *schema.REQUIRED_INCIDENT_COLUMNS[1:]]


def as_upserts(raw: DataFrame) -> DataFrame:
    """Raw feed rows in correction form: every row an upsert of its own version."""
    return raw.select(
        "id", "updated_on", F.lit("upsert").alias("op"), *schema.REQUIRED_INCIDENT_COLUMNS[1:]
    )


def keep_clean_table_current(
    spark: SparkSession, raw_stream: DataFrame, store_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Clean each micro-batch of the raw feed and merge it into the stored clean table.

    Per id the complete version with the greatest ``updated_on`` wins
    against the stored row, so batch sizes, arrival order, re-delivered rows
    and a re-run batch after a restart all lead to the same table.
    """
    ensure_store(spark, store_path)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        apply_updates(spark, store_path, as_upserts(batch))

    return run_batches(raw_stream, merge_batch, checkpoint, available_now, name=None)


def apply_correction_stream(
    spark: SparkSession,
    updates_stream: DataFrame,
    store_path: str,
    tombstones: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Merge each micro-batch of corrections into the stored clean table.

    Deletes are remembered as tombstones, so an older upsert arriving after a
    newer delete cannot bring the id back, and any batching or order gives
    the table of a single batch merge.
    """
    ensure_store(spark, store_path)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        apply_updates(spark, store_path, batch.select(*UPSERT_COLUMNS), tombstones=tombstones)

    return run_batches(updates_stream, merge_batch, checkpoint, available_now)
