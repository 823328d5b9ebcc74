"""Row-level ingest jobs: parsing, flags, completeness, latest versions, rejects, enrichment."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from blotter import schema
from blotter.config import fresh_work_path
from blotter.functions import parse_timestamp
from blotter.operators import cleaning
from blotter.operators.enrich import enrich_category as enrich
from blotter.operators.splits import time_range_filter as range_filter
from blotter.plans.inputs import (
    PARSED_TIME_SQL,
    clean,
    crime_families,
    parsed_incidents,
    raw_incidents,
    store_clean,
    with_clean,
    with_parsed,
)
from blotter.sources.sinks import read_rejects, write_rejects

# Default window of the time-range job: the first half of 2025 (session zone).
RANGE_LO = "2025-01-01 00:00:00"
RANGE_HI = "2025-07-01 00:00:00"


def parse_incident_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row's id and date text with its parsed time, year, month and hour."""
    return parsed_incidents(spark, tables_dir).select("id", "date", "date_ts", "year", "month", "hour")


def incident_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row's arrest and domestic text with the numeric label and indicator."""
    return parsed_incidents(spark, tables_dir).select("id", "arrest", "domestic", "arrest_label", "domestic_int")


def drop_incomplete_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows whose id, parsed time, category, district and beat are all present."""
    raw = raw_incidents(spark, tables_dir)
    with_time = raw.withColumn("date_ts", parse_timestamp("date"))
    return cleaning.drop_incomplete(with_time).select(*raw.columns, "date_ts")


def latest_incident_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One raw row per id: its most recently published version, nothing else dropped."""
    return cleaning.latest_versions(raw_incidents(spark, tables_dir), "id", "updated_on")


def incident_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row cleaning leaves out, with its reason, quarantined beside the clean dataset."""
    root = fresh_work_path(spark, "incidents")
    store_clean(spark, tables_dir, f"{root}/clean")
    quarantine = f"{root}/quarantine"
    write_rejects(cleaning.incident_rejects(raw_incidents(spark, tables_dir)), quarantine)
    return read_rejects(spark, quarantine)


def enrich_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each clean incident's crime family, ``Other`` when the category is not listed."""
    enriched = enrich(clean(spark, tables_dir), crime_families(spark, tables_dir))
    return enriched.select("id", "primary_type", "crime_family")


def time_range_filter(
    spark: SparkSession, tables_dir: str, lo: str | datetime | None = RANGE_LO, hi: str | datetime | None = RANGE_HI
) -> DataFrame:
    """Clean incidents with ``lo < date_ts <= hi`` (session zone); either end may be None."""
    return range_filter(clean(spark, tables_dir), lo, hi).select("id", "date_ts", "primary_type", "arrest_label")


_RAW_COLUMNS = ", ".join(f.name for f in schema.INCIDENTS.fields if f.name not in ("updated_on", "ingested_at"))
_RAW_SELECT = f"{_RAW_COLUMNS}, timezone('UTC', updated_on) AS updated_on, timezone('UTC', ingested_at) AS ingested_at"

PARSE_INCIDENT_TIME_SQL = with_parsed("SELECT id, date, date_ts, year, month, hour FROM parsed")

INCIDENT_FLAGS_SQL = with_parsed("SELECT id, arrest, domestic, arrest_label, domestic_int FROM parsed")

DROP_INCOMPLETE_INCIDENTS_SQL = f"""
SELECT {_RAW_SELECT}, date_ts FROM (SELECT *, CAST({PARSED_TIME_SQL} AS TIMESTAMP) AS date_ts FROM incidents) AS p
WHERE id IS NOT NULL AND date_ts IS NOT NULL AND primary_type IS NOT NULL
  AND district IS NOT NULL AND beat IS NOT NULL
"""

LATEST_INCIDENT_VERSIONS_SQL = f"""
SELECT {_RAW_SELECT} FROM incidents
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_on DESC) = 1
"""

INCIDENT_REJECTS_SQL = with_parsed("""
, complete AS (
  SELECT *, max(updated_on) OVER (PARTITION BY id) AS latest,
         row_number() OVER (PARTITION BY id, updated_on) AS copy
  FROM parsed
  WHERE date_ts IS NOT NULL AND id IS NOT NULL AND primary_type IS NOT NULL
    AND district IS NOT NULL AND beat IS NOT NULL
)
SELECT id, timezone('UTC', updated_on) AS updated_on, date, 'bad_date' AS reason FROM parsed WHERE date_ts IS NULL
UNION ALL
SELECT id, timezone('UTC', updated_on), date, 'missing_field' FROM parsed
WHERE date_ts IS NOT NULL AND (id IS NULL OR primary_type IS NULL OR district IS NULL OR beat IS NULL)
UNION ALL
SELECT id, timezone('UTC', updated_on), date, CASE WHEN updated_on < latest THEN 'superseded' ELSE 'duplicate' END
FROM complete WHERE updated_on < latest OR copy > 1
""")

ENRICH_CATEGORY_SQL = with_clean("""
SELECT c.id, c.primary_type, COALESCE(f.crime_family, 'Other') AS crime_family
FROM clean c LEFT JOIN crime_families f ON c.primary_type = f.primary_type
""")

TIME_RANGE_FILTER_SQL = with_clean(f"""
SELECT id, date_ts, primary_type, arrest_label FROM clean
WHERE date_ts > TIMESTAMP '{RANGE_LO}' AND date_ts <= TIMESTAMP '{RANGE_HI}'
""")
