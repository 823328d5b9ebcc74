"""Jobs on places, weeks and the course of reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.operators import history, patterns
from blotter.operators import near_repeats as repeats
from blotter.operators.cleaning import drop_incomplete
from blotter.plans.inputs import PARSED_INCIDENTS_SQL, clean, parsed_incidents, raw_incidents, with_clean
from blotter.sources import read_table


def repeat_location_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blocks by the number of days with incidents in each year, for patrol planning."""
    return patterns.repeat_blocks(clean(spark, tables_dir, "year", "date_ts", "block"))


def weekly_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each district and category's weekly incidents against the eight weeks before."""
    return patterns.weekly_spikes(clean(spark, tables_dir, "date_ts", "district", "primary_type"))


def incident_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every incident with its period of validity, to reproduce past reports."""
    return history.incident_history(raw_incidents(spark, tables_dir), read_table(spark, tables_dir, "incident_updates"))


def reporting_maturity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each month's count and arrest rate grew as reports came in."""
    return history.reporting_maturity(drop_incomplete(parsed_incidents(spark, tables_dir)), raw_incidents(spark, tables_dir))


def near_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each incident, the earlier ones of its category within 200 metres and 14 days."""
    return repeats.near_repeats(clean(spark, tables_dir, "date_ts", "primary_type", "latitude", "longitude"))


REPEAT_LOCATION_BLOCKS_SQL = with_clean("""
SELECT year, block, count(DISTINCT CAST(date_ts AS DATE)) AS incident_days, count(*) AS incident_count,
       CAST(rank() OVER (PARTITION BY year ORDER BY count(DISTINCT CAST(date_ts AS DATE)) DESC) AS INTEGER) AS rank
FROM clean JOIN (SELECT DISTINCT CAST(id AS VARCHAR) AS id, timezone('UTC', updated_on) AS updated_on, block FROM incidents) AS b
  USING (id, updated_on)
GROUP BY year, block
""")

WEEKLY_SPIKES_SQL = with_clean("""
, counts AS (
  SELECT CAST(date_trunc('week', date_ts) AS DATE) AS week, district, primary_type, count(*) AS incident_count FROM clean GROUP BY ALL
), baseline AS (
  SELECT c.week, c.district, c.primary_type, c.incident_count,
         avg(COALESCE(p.incident_count, 0)) AS mean, stddev_pop(COALESCE(p.incident_count, 0)) AS std,
         min(COALESCE(p.incident_count, 0)) = max(COALESCE(p.incident_count, 0)) AS constant,
         c.week >= (SELECT min(week) FROM counts) + 56 AS known
  FROM counts AS c CROSS JOIN range(1, 9) AS r(back)
  LEFT JOIN counts AS p ON p.week = c.week - CAST(7 * back AS INTEGER) AND p.district = c.district AND p.primary_type = c.primary_type
  GROUP BY ALL
)
SELECT week, district, primary_type, incident_count, CASE WHEN known THEN mean END AS baseline_mean,
       CASE WHEN known THEN std END AS baseline_std, CASE WHEN known AND NOT constant THEN (incident_count - mean) / std END AS z_score
FROM baseline
""")

INCIDENT_HISTORY_SQL = """
WITH versions AS (
  SELECT DISTINCT id, updated_on, 'upsert' AS op, date, primary_type, arrest, domestic, district, beat
  FROM incidents ANTI JOIN incident_updates USING (id, updated_on)
  UNION ALL
  SELECT DISTINCT id, updated_on, op, date, primary_type, arrest, domestic, district, beat FROM incident_updates
), periods AS (
  SELECT *, lead(updated_on) OVER (PARTITION BY id ORDER BY updated_on) AS valid_to FROM versions
)
SELECT id, timezone('UTC', updated_on) AS valid_from, timezone('UTC', valid_to) AS valid_to,
       date, primary_type, arrest, domestic, district, beat
FROM periods WHERE op != 'delete'
"""

REPORTING_MATURITY_SQL = f"""
WITH parsed AS ({PARSED_INCIDENTS_SQL}), landed AS (
  SELECT *, CAST(date_trunc('month', timezone('UTC', ingested_at)) + INTERVAL 1 MONTH AS DATE) AS lands FROM parsed
), times AS (SELECT DISTINCT lands AS as_of FROM landed), known AS (
  SELECT as_of, CAST(date_trunc('month', date_ts) AS DATE) AS incident_month, arrest_label
  FROM times JOIN landed ON lands <= as_of
  WHERE date_ts IS NOT NULL AND primary_type IS NOT NULL AND district IS NOT NULL AND beat IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY as_of, id ORDER BY updated_on DESC) = 1
), months AS (
  SELECT as_of, incident_month, count(*) AS incident_count, avg(arrest_label) AS arrest_rate FROM known GROUP BY ALL
)
SELECT m.*, 100.0::DOUBLE * m.incident_count / f.incident_count AS completeness_pct
FROM months AS m LEFT JOIN months AS f ON f.incident_month = m.incident_month AND f.as_of = (SELECT max(as_of) FROM times)
"""
