"""Run analytics: scaling reports from job timings, audit tables from stage logs."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.config import fresh_work_path, raise_unless_missing, work_path
from blotter.operators import audit, scaling
from blotter.sources import read_table, write_report_csv

# Where the batch job lived on its hosts; hidden from audit details.
PROJECT_ROOT = "/srv/incident-job"


def scaling_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost, throughput, speedup and efficiency per logged scaling run; written as one CSV."""
    report = scaling.scaling_report(read_table(spark, tables_dir, "job_timings")).checkpoint()
    write_report_csv(report, fresh_work_path(spark, "scaling-report"))
    return report


def redact_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each logged stage's details with the project root and local paths hidden."""
    log = read_table(spark, tables_dir, "pipeline_log")
    return audit.redact_details(log, PROJECT_ROOT).select("run_id", "step", "details", "clean_details")


def read_stage_audit(spark: SparkSession, table: str, declared: T.StructType) -> DataFrame:
    """The audit table of stage records, also where earlier rows lie in one folder per run."""
    found = spark.read.schema(declared).option("recursiveFileLookup", True).parquet(table)
    # Files in such a folder lack the column that the folder's name holds.
    folder = F.regexp_extract("_metadata.file_path", "/run_id=([^/]+)/[^/]+$", 1)
    return found.withColumn("run_id", F.coalesce("run_id", folder.try_cast(declared["run_id"].dataType)))


def append_new_audit_rows(spark: SparkSession, rows: DataFrame, table: str) -> None:
    """Append rows whose (run_id, step) the audit table lacks; earlier rows are never rewritten.

    The anti-join makes a rerun over the same log append nothing. Rows are written in order of
    run, so that a run's rows lie together, while the number of files does not grow with the runs.
    """
    try:
        existing = read_stage_audit(spark, table, rows.schema).select("run_id", "step")
        fresh = rows.join(existing, ["run_id", "step"], "left_anti")
    except AnalysisException as error:
        raise_unless_missing(error)
        fresh = rows
    fresh.sort("run_id", "step").write.mode("append").parquet(table)


def run_audit(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """One redacted row per (run, step) of the stage log, appended to the audit table by run."""
    rows = audit.run_audit(read_table(spark, tables_dir, "pipeline_log"), PROJECT_ROOT).checkpoint()
    append_new_audit_rows(spark, rows, table or work_path(spark, "audit", "run_audit"))
    return rows


REDACT_PATHS_SQL = f"""
SELECT run_id, step, details,
       regexp_replace(regexp_replace(replace(COALESCE(details, ''), '{PROJECT_ROOT}', '<project>'),
                      '/Users/\\S*', '<path>', 'g'), '[A-Za-z]:\\\\+\\S*', '<path>', 'g') AS clean_details
FROM pipeline_log
"""

RUN_AUDIT_SQL = f"""
SELECT run_id, step, status, source,
       regexp_replace(regexp_replace(replace(
           substr(COALESCE(details, ''), 1, CASE WHEN status = 'failed' THEN 800 ELSE 300 END),
           '{PROJECT_ROOT}', '<project>'), '/Users/\\S*', '<path>', 'g'), '[A-Za-z]:\\\\+\\S*', '<path>', 'g')
         AS details,
       ts
FROM (SELECT DISTINCT * FROM pipeline_log) AS l
"""

SCALING_REPORT_SQL = """
WITH t AS (SELECT DISTINCT * FROM job_timings),
b AS (SELECT *, max(CASE WHEN test_type = 'strong_scaling' AND workers = 1 THEN runtime_sec END)
                  OVER (PARTITION BY run_id) AS base FROM t)
SELECT run_id, job, test_type, workers, data_fraction, runtime_sec, runtime_sec * workers AS cost_index,
       bottleneck_hint,
       CASE WHEN test_type = 'strong_scaling' THEN base / NULLIF(runtime_sec, 0) END AS speedup,
       CASE WHEN test_type = 'strong_scaling' THEN base / NULLIF(runtime_sec, 0) / NULLIF(workers, 0) END
         AS efficiency,
       data_fraction / NULLIF(runtime_sec, 0) AS throughput_proxy
FROM b
"""
