"""Audit tables built from logged stage records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions import redact_paths

# Longest details text kept for a failed stage and for any other stage.
FAILED_DETAILS_CHARS = 800
DETAILS_CHARS = 300

AUDIT_COLUMNS = ["run_id", "step", "status", "source", "details", "ts"]


def redact_details(df: DataFrame, project_root: str, col: str = "details", out: str = "clean_details") -> DataFrame:
    """Add ``out``: ``col`` with the project root and local paths hidden."""
    return df.withColumn(out, redact_paths(col, project_root))


def cut_and_redact(project_root: str, details: str = "details", status: str = "status"):
    """Details text: null as empty, cut by status, then redacted."""
    text = F.coalesce(F.col(details), F.lit(""))
    limit = F.when(F.col(status) == F.lit("failed"), F.lit(FAILED_DETAILS_CHARS)).otherwise(F.lit(DETAILS_CHARS))
    return redact_paths(F.substring(text, F.lit(1), limit), project_root)


def run_audit(log: DataFrame, project_root: str) -> DataFrame:
    """One redacted row per (run, step); exact duplicate rows count once."""
    return log.distinct().withColumn("details", cut_and_redact(project_root)).select(*AUDIT_COLUMNS)
