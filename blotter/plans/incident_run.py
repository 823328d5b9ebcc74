"""The scheduled end-to-end run: ingest, clean, store, report, model, scaling, audit.

Every stage appends one audit row (status, source or sink, row count,
details) under the run's id. A failing stage appends a ``failed`` row and
the run stops there with the error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter import schema
from blotter.config import fresh_work_path, work_path
from blotter.operators import audit as audit_ops
from blotter.operators import quality, scaling, trends
from blotter.plans.modeling import build_model_report
from blotter.plans.runs import PROJECT_ROOT, append_new_audit_rows
from blotter.plans.storage import StageLog, ingest_clean_store
from blotter.sources import read_table, table_path, write_report_csv


def run_incident_job(
    spark: SparkSession,
    tables_dir: str,
    sources: Sequence[str] | None = None,
    output_root: str | None = None,
    audit_table: str | None = None,
    tune: bool = True,
    run_id: str | None = None,
    fmt: str = "parquet",
    sample_fraction: float = 0.05,
) -> str:
    """Run every stage in order and return the run id; the audit table holds one row per stage.

    ``fmt`` is the format of ``sources`` (``parquet`` or ``csv``); ``sample_fraction`` is the
    share of incidents that models are fitted on.
    """
    root = output_root or fresh_work_path(spark, "incident-run")
    log = StageLog(spark, audit_table or work_path(spark, "audit", "runs"), run_id)
    sources = list(sources or [table_path(tables_dir, "incidents")])

    # Later stages re-read the stored Parquet dataset, each pruned to the columns it needs.
    stored = ingest_clean_store(
        spark, sources, f"{root}/incidents", snapshot_path=f"{root}/snapshot", log=log,
        quarantine_path=f"{root}/quarantine", fmt=fmt,
    ).select(*schema.CLEAN_COLUMNS)
    step = "reports"
    try:
        families = read_table(spark, tables_dir, "crime_families")
        quality_report = quality.quality_report(stored, period_col="year")
        write_report_csv(quality_report, f"{root}/reports/quality")
        trend = trends.trend_report(stored, families)
        write_report_csv(trend, f"{root}/reports/trend", trends.trend_order())
        log.add(step, "success", f"{root}/reports", None, "quality and trend reports written")

        step = "ml_scaling"
        report, winner = build_model_report(spark, stored, tune=tune, sample_fraction=sample_fraction)
        write_report_csv(report, f"{root}/reports/models")
        timings = scaling.scaling_report(read_table(spark, tables_dir, "job_timings"))
        write_report_csv(timings, f"{root}/reports/scaling")
        log.add(step, "success", f"{root}/reports", None, f"winner={winner}")

        step = "audit"
        stage_log = audit_ops.run_audit(read_table(spark, tables_dir, "pipeline_log"), PROJECT_ROOT)
        append_new_audit_rows(spark, stage_log, f"{root}/stage_audit")
        log.add(step, "success", f"{root}/stage_audit", None, "stage log redacted and appended")
    except Exception as exc:
        log.add(step, "failed", root, None, str(exc))
        raise
    finally:
        log.flush()
    return log.run_id


def read_run(spark: SparkSession, audit_table: str, run_id: str) -> DataFrame:
    """The audit rows of one run, in stage order."""
    return (
        spark.read.schema(schema.RUN_AUDIT)
        .parquet(audit_table)
        .filter(F.col("run_id") == F.lit(run_id))
        .orderBy("ts")
    )


def full_incident_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the scheduled job end to end over the tables and return its audit rows."""
    table = work_path(spark, "audit", "runs")
    run_id = run_incident_job(spark, tables_dir, audit_table=table)
    return read_run(spark, table, run_id)
