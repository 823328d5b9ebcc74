"""Feed-quality jobs: how the raw feed and its corrections deviate from a clean stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.operators import feed_quality
from blotter.plans.inputs import parsed_incidents, raw_incidents, with_parsed
from blotter.sources import read_table


def category_variant_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category texts written several ways (case, padding), so the feed owner can fix them at the source."""
    return feed_quality.category_variants(raw_incidents(spark, tables_dir))


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ingest day, the share of rows landing more than 30 days after the incident."""
    return feed_quality.late_arrivals(parsed_incidents(spark, tables_dir))


def correction_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per corrected id: versions, deletes and how many categories and arrest texts it went through."""
    return feed_quality.correction_churn(read_table(spark, tables_dir, "incident_updates"))


CATEGORY_VARIANT_REPORT_SQL = """
WITH c AS (
  SELECT upper(trim(primary_type)) AS canonical, primary_type AS variant, count(*) AS row_count
  FROM incidents WHERE primary_type IS NOT NULL GROUP BY ALL
)
SELECT canonical, variant, row_count,
       100.0::DOUBLE * row_count / sum(row_count) OVER (PARTITION BY canonical) AS share_pct
FROM c QUALIFY count(*) OVER (PARTITION BY canonical) > 1
"""

LATE_ARRIVAL_PROFILE_SQL = with_parsed("""
SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS ingest_day, count(*) AS rows,
       count(*) FILTER (WHERE timezone('UTC', ingested_at) > date_ts + INTERVAL 30 DAY) AS late_rows,
       count(*) FILTER (WHERE timezone('UTC', ingested_at) > date_ts + INTERVAL 30 DAY)::DOUBLE / count(*)
         AS late_share
FROM parsed WHERE date_ts IS NOT NULL GROUP BY ALL
""")

CORRECTION_CHURN_SQL = """
SELECT id, count(DISTINCT updated_on) AS versions, count(*) FILTER (WHERE op = 'delete') AS deletes,
       count(DISTINCT primary_type) AS distinct_categories, count(DISTINCT arrest) AS distinct_arrest_values,
       timezone('UTC', min(updated_on)) AS first_update, timezone('UTC', max(updated_on)) AS last_update
FROM (SELECT DISTINCT * FROM incident_updates) AS u GROUP BY id
"""
