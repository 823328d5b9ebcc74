"""Streaming jobs run over the tables as landed files, returning their result once caught up.

Each job streams a table's files with ``availableNow`` (all landed data in
as many micro-batches as the source produces, then stop), keeping its
checkpoint and outputs under a fresh folder of the shared location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter import schema
from blotter.config import fresh_work_path
from blotter.operators.merge import MERGED_COLUMNS
from blotter.plans.inputs import PARSED_INCIDENTS_SQL, store_clean
from blotter.plans.runs import PROJECT_ROOT, RUN_AUDIT_SQL, read_stage_audit
from blotter.plans.reports import QUALITY_BY_YEAR_SQL
from blotter.plans.storage import CLEAN_AND_STORE_INCIDENTS_SQL, MERGE_INCIDENT_UPDATES_SQL
from blotter.sources import read_stored_incidents
from blotter.streaming import audit, counts, incidents
from blotter.streaming.feeds import file_stream


def _feed(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table as a stream, be it one file or a folder of files."""
    # A plain path would have to be a folder; a pattern matches either.
    return file_stream(spark, f"{tables_dir.rstrip('/')}/{{{name}.parquet}}", schema.TABLES[name])


def stream_clean_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the incident feed as it lands, keeping the stored clean table current."""
    root = fresh_work_path(spark, "stream-clean")
    incidents.keep_clean_table_current(spark, _feed(spark, tables_dir, "incidents"), f"{root}/store", f"{root}/checkpoint")
    return read_stored_incidents(spark, f"{root}/store").select(*schema.CLEAN_COLUMNS)


def stream_merge_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the correction feed to the stored clean table as corrections land."""
    root = fresh_work_path(spark, "stream-merge")
    store = store_clean(spark, tables_dir, f"{root}/store")
    incidents.apply_correction_stream(
        spark, _feed(spark, tables_dir, "incident_updates"), store, f"{root}/tombstones", f"{root}/checkpoint"
    )
    return read_stored_incidents(spark, store).select(*MERGED_COLUMNS)


def stream_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily incident counts and arrests per category; rows landing over 30 days late are left out."""
    root = fresh_work_path(spark, "stream-daily")
    counts.land_countable_rows(spark, _feed(spark, tables_dir, "incidents"), f"{root}/rows", f"{root}/checkpoint")
    return counts.read_daily_counts(spark, f"{root}/rows")


def stream_quality_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw-feed quality measures per incident year, maintained as the feed streams in."""
    root = fresh_work_path(spark, "stream-quality")
    counts.maintain_quality_by_year(
        spark, _feed(spark, tables_dir, "incidents"), f"{root}/measures", f"{root}/distinct", f"{root}/checkpoint"
    )
    return counts.read_quality_by_year(spark, f"{root}/measures", f"{root}/distinct")


def stream_audit_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage records appended to the redacted audit table once per (run, step) as they arrive."""
    root = fresh_work_path(spark, "stream-audit")
    audit.append_audit_stream(
        spark, _feed(spark, tables_dir, "pipeline_log"), f"{root}/audit", PROJECT_ROOT, f"{root}/checkpoint"
    )
    return read_stage_audit(spark, f"{root}/audit", schema.PIPELINE_LOG).select(
        "run_id", "step", "status", "source", "details", "ts"
    )


STREAM_CLEAN_INCIDENTS_SQL = CLEAN_AND_STORE_INCIDENTS_SQL
STREAM_MERGE_UPDATES_SQL = MERGE_INCIDENT_UPDATES_SQL
STREAM_QUALITY_BY_YEAR_SQL = QUALITY_BY_YEAR_SQL
STREAM_AUDIT_LOG_SQL = RUN_AUDIT_SQL
STREAM_DAILY_COUNTS_SQL = f"""
WITH parsed AS ({PARSED_INCIDENTS_SQL}),
counted AS (
  SELECT * FROM parsed
  WHERE id IS NOT NULL AND date_ts IS NOT NULL AND primary_type IS NOT NULL AND district IS NOT NULL
    AND beat IS NOT NULL AND timezone('UTC', ingested_at) <= date_ts + INTERVAL 30 DAY
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingested_at, updated_on) = 1
)
SELECT CAST(date_ts AS DATE) AS day, primary_type, count(*) AS incident_count,
       CAST(sum(arrest_label) AS BIGINT) AS arrests
FROM counted GROUP BY ALL
"""
