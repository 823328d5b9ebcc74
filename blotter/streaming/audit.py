"""Streaming append of stage records to the redacted audit table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from blotter.operators.audit import AUDIT_COLUMNS, cut_and_redact
from blotter.plans.runs import append_new_audit_rows
from blotter.streaming.feeds import run_batches


def append_audit_stream(
    spark: SparkSession,
    log_stream: DataFrame,
    table: str,
    project_root: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Redact and cut each batch's stage records and append those whose (run, step) is new.

    Re-delivered rows and a batch re-run after a restart find their keys
    already in the table and append nothing.
    """

    def append(batch: DataFrame, batch_id: int) -> None:
        rows = batch.distinct().withColumn("details", cut_and_redact(project_root)).select(*AUDIT_COLUMNS)
        append_new_audit_rows(spark, rows.dropDuplicates(["run_id", "step"]), table)

    return run_batches(log_stream, append, checkpoint, available_now)
