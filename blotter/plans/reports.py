"""Quality and trend reports over the incident tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.config import fresh_work_path
from blotter.operators import profile, quality, splits, trends
from blotter.plans.inputs import PARSED_INCIDENTS_SQL, clean, crime_families, parsed_incidents, with_clean, with_parsed
from blotter.sources import write_report_csv

# --- data quality ---------------------------------------------------------------------------


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of the clean incidents per year (as text) and overall (``ALL``), written as one CSV."""
    report = quality.quality_report(clean(spark, tables_dir, "date_ts", "year", "arrest_label", "domestic_int"), period_col="year").checkpoint()
    write_report_csv(report, fresh_work_path(spark, "quality-report"))
    return report


def quality_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ``ALL`` row of quality measures over every raw row."""
    return quality.quality_overall(parsed_incidents(spark, tables_dir))


def quality_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures per incident year of the raw feed; unparseable times form a null period."""
    return quality.quality_by_period(parsed_incidents(spark, tables_dir))


def approx_quality_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``quality_by_year`` with sketch-based distinct id counts for very large feeds."""
    return quality.approx_quality_by_period(parsed_incidents(spark, tables_dir))


def quality_before_after_cleaning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality measures of the raw feed (``raw``) and of the clean table (``clean``)."""
    raw = quality.quality_report(parsed_incidents(spark, tables_dir))
    cleaned = quality.quality_report(clean(spark, tables_dir, "date_ts", "year", "arrest_label", "domestic_int"))
    return raw.select(F.lit("raw").alias("stage"), "*").unionByName(
        cleaned.select(F.lit("clean").alias("stage"), "*")
    )


_QUALITY_MEASURES_SQL = """count(*) AS row_count, count(DISTINCT id) AS distinct_ids,
       count(*) - count(DISTINCT id) AS duplicate_id_count,
       count(*) FILTER (WHERE date_ts IS NULL) AS null_date_count,
       avg(arrest_label) AS arrest_rate, avg(domestic_int)::DOUBLE AS domestic_rate,
       min(date_ts) AS min_date, max(date_ts) AS max_date"""

QUALITY_REPORT_SQL = with_clean(f"""
SELECT CAST(year AS VARCHAR) AS year, {_QUALITY_MEASURES_SQL} FROM clean GROUP BY year
UNION ALL
SELECT 'ALL' AS year, {_QUALITY_MEASURES_SQL} FROM clean
""")

QUALITY_OVERALL_SQL = with_parsed(f"SELECT 'ALL' AS period, {_QUALITY_MEASURES_SQL} FROM parsed")

QUALITY_BY_YEAR_SQL = with_parsed(
    f"SELECT CAST(year AS VARCHAR) AS period, {_QUALITY_MEASURES_SQL} FROM parsed GROUP BY year"
)

QUALITY_BEFORE_AFTER_CLEANING_SQL = with_clean(f"""
, parsed AS ({PARSED_INCIDENTS_SQL})
SELECT 'raw' AS stage, CAST(year AS VARCHAR) AS period, {_QUALITY_MEASURES_SQL} FROM parsed GROUP BY year
UNION ALL SELECT 'raw', 'ALL', {_QUALITY_MEASURES_SQL} FROM parsed
UNION ALL
SELECT 'clean', CAST(year AS VARCHAR), {_QUALITY_MEASURES_SQL} FROM clean GROUP BY year
UNION ALL SELECT 'clean', 'ALL', {_QUALITY_MEASURES_SQL} FROM clean
""")

# --- yearly category trends -----------------------------------------------------------------


def trend_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year and category: count, rates, share, change, rank and family; written as one CSV."""
    report = trends.trend_report(clean(spark, tables_dir, "year", "primary_type", "arrest_label", "domestic_int"), crime_families(spark, tables_dir)).checkpoint()
    write_report_csv(report, fresh_work_path(spark, "trend-report"), trends.trend_order())
    return report.orderBy(*trends.trend_order())


def category_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and arrest / domestic rates per year, category and family."""
    return trends.category_stats(clean(spark, tables_dir, "year", "primary_type", "arrest_label", "domestic_int"), crime_families(spark, tables_dir))


def share_of_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's percentage of its year's clean incidents."""
    stats = trends.grouped_rates(clean(spark, tables_dir, "year", "primary_type"), ["year", "primary_type"], rates={})
    return trends.share_of_period(stats)


def year_over_year_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change against the category's latest earlier year with incidents (gaps are skipped)."""
    stats = trends.grouped_rates(clean(spark, tables_dir, "year", "primary_type"), ["year", "primary_type"], rates={})
    return trends.period_over_period(stats, keep_previous=True).select(
        "year", "primary_type", "crime_count", "prev_count", "yoy_change_pct"
    )


def year_over_year_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change against the immediately preceding calendar year only (a gap gives null)."""
    stats = trends.grouped_rates(clean(spark, tables_dir, "year", "primary_type"), ["year", "primary_type"], rates={})
    return trends.period_over_period(stats, strict=True, keep_previous=True).select(
        "year", "primary_type", "crime_count", "prev_count", "yoy_change_pct"
    )


def rank_in_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position of each category within its year by count (ties by category text)."""
    stats = trends.grouped_rates(clean(spark, tables_dir, "year", "primary_type"), ["year", "primary_type"], rates={})
    return trends.rank_in_period(stats)


def family_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly count, share, arrest rate and change per crime family."""
    return trends.family_trend(clean(spark, tables_dir, "year", "primary_type", "arrest_label"), crime_families(spark, tables_dir))


def top_beats_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten beats with most clean incidents in each year."""
    return trends.top_per_period(clean(spark, tables_dir, "year", "beat", "arrest_label"), "beat", k=10)


def beat_arrest_rate_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per beat and year, the arrest rate against the beat's previous year (both years 20+ incidents)."""
    return trends.rate_changes(clean(spark, tables_dir, "year", "beat", "arrest_label"), "beat")


def district_arrest_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, share of year and flag rates per (year, district)."""
    return trends.district_rates(clean(spark, tables_dir, "year", "district", "arrest_label", "domestic_int"))


def time_of_week_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and flag rates for night / day and weekend / weekday."""
    return trends.time_of_week_rates(clean(spark, tables_dir, "date_ts", "hour", "arrest_label", "domestic_int"))


def arrest_rate_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and arrest rate per hour of day."""
    return trends.rate_by_hour(clean(spark, tables_dir, "hour", "arrest_label"))


def monthly_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and arrest rate per (year, month, category)."""
    return trends.monthly_category_counts(clean(spark, tables_dir, "year", "month", "primary_type", "arrest_label"))


def count_by_year_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean incidents per (year, category): the strong-scaling job."""
    return profile.count_by(clean(spark, tables_dir, "year", "primary_type"), "year", "primary_type")


def sampled_arrest_rate_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrest rate per year from a seeded 25% row sample: the weak-scaling job."""
    return profile.sampled_mean_label_by(clean(spark, tables_dir, "year", "arrest_label"), fraction=0.25, seed=42)


def time_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest and latest clean incident time."""
    return splits.time_bounds(clean(spark, tables_dir, "date_ts"))


def distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct labels and distinct categories of the clean incidents."""
    return splits.distinct_counts(clean(spark, tables_dir, "arrest_label", "primary_type"))


_YEAR_CATEGORY_COUNTS_SQL = "SELECT year, primary_type, count(*) AS crime_count FROM clean GROUP BY year, primary_type"

TREND_REPORT_SQL = with_clean(f"""
, stats AS (
  SELECT c.year, c.primary_type, COALESCE(f.crime_family, 'Other') AS crime_family,
         count(*) AS crime_count, avg(arrest_label) AS arrest_rate, avg(domestic_int)::DOUBLE AS domestic_rate
  FROM clean c LEFT JOIN crime_families f ON c.primary_type = f.primary_type
  GROUP BY c.year, c.primary_type, COALESCE(f.crime_family, 'Other')
)
SELECT year, primary_type, crime_family, crime_count, arrest_rate, domestic_rate,
       100.0::DOUBLE * crime_count / sum(crime_count) OVER (PARTITION BY year) AS crime_share_pct,
       100.0::DOUBLE * (crime_count - lag(crime_count) OVER w) / lag(crime_count) OVER w AS yoy_change_pct,
       CAST(row_number() OVER (PARTITION BY year ORDER BY crime_count DESC, primary_type) AS INTEGER) AS rank_in_year
FROM stats
WINDOW w AS (PARTITION BY primary_type ORDER BY year)
ORDER BY year DESC, rank_in_year
""")

CATEGORY_STATS_SQL = with_clean("""
SELECT c.year, c.primary_type, COALESCE(f.crime_family, 'Other') AS crime_family,
       count(*) AS crime_count, avg(arrest_label) AS arrest_rate, avg(domestic_int)::DOUBLE AS domestic_rate
FROM clean c LEFT JOIN crime_families f ON c.primary_type = f.primary_type
GROUP BY ALL
""")

SHARE_OF_YEAR_SQL = with_clean(f"""
SELECT year, primary_type, crime_count,
       100.0::DOUBLE * crime_count / sum(crime_count) OVER (PARTITION BY year) AS crime_share_pct
FROM ({_YEAR_CATEGORY_COUNTS_SQL}) AS s
""")

YEAR_OVER_YEAR_CHANGE_SQL = with_clean(f"""
SELECT year, primary_type, crime_count, prev_count,
       100.0::DOUBLE * (crime_count - prev_count) / prev_count AS yoy_change_pct
FROM (SELECT *, lag(crime_count) OVER (PARTITION BY primary_type ORDER BY year) AS prev_count
      FROM ({_YEAR_CATEGORY_COUNTS_SQL}) AS s) AS t
""")

YEAR_OVER_YEAR_STRICT_SQL = with_clean(f"""
SELECT s.year, s.primary_type, s.crime_count, p.crime_count AS prev_count,
       100.0::DOUBLE * (s.crime_count - p.crime_count) / p.crime_count AS yoy_change_pct
FROM ({_YEAR_CATEGORY_COUNTS_SQL}) AS s
LEFT JOIN ({_YEAR_CATEGORY_COUNTS_SQL}) AS p ON p.primary_type = s.primary_type AND p.year = s.year - 1
""")

RANK_IN_YEAR_SQL = with_clean(f"""
SELECT year, primary_type, crime_count,
       CAST(row_number() OVER (PARTITION BY year ORDER BY crime_count DESC, primary_type) AS INTEGER) AS rank_in_year
FROM ({_YEAR_CATEGORY_COUNTS_SQL}) AS s
""")

FAMILY_TREND_SQL = with_clean("""
, fam AS (
  SELECT c.year, COALESCE(f.crime_family, 'Other') AS crime_family, count(*) AS family_count,
         avg(arrest_label) AS arrest_rate
  FROM clean c LEFT JOIN crime_families f ON c.primary_type = f.primary_type
  GROUP BY ALL
)
SELECT year, crime_family, family_count, arrest_rate,
       100.0::DOUBLE * family_count / sum(family_count) OVER (PARTITION BY year) AS share_pct,
       100.0::DOUBLE * (family_count - lag(family_count) OVER w) / lag(family_count) OVER w AS yoy_change_pct
FROM fam WINDOW w AS (PARTITION BY crime_family ORDER BY year)
""")

TOP_BEATS_BY_YEAR_SQL = with_clean("""
SELECT year, rank, beat, incident_count, share_pct, arrest_rate FROM (
  SELECT year, beat, count(*) AS incident_count, avg(arrest_label) AS arrest_rate,
         100.0::DOUBLE * count(*) / sum(count(*)) OVER (PARTITION BY year) AS share_pct,
         CAST(row_number() OVER (PARTITION BY year ORDER BY count(*) DESC, beat) AS INTEGER) AS rank
  FROM clean GROUP BY year, beat
) AS t WHERE rank <= 10
""")

DISTRICT_ARREST_RATES_SQL = with_clean("""
SELECT year, district, count(*) AS incident_count,
       100.0::DOUBLE * count(*) / sum(count(*)) OVER (PARTITION BY year) AS share_pct,
       avg(arrest_label) AS arrest_rate, avg(domestic_int)::DOUBLE AS domestic_rate
FROM clean GROUP BY year, district
""")

TIME_OF_WEEK_RATES_SQL = with_clean("""
SELECT CASE WHEN dayofweek(date_ts) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend,
       CASE WHEN hour >= 20 OR hour <= 5 THEN 1 ELSE 0 END AS is_night,
       count(*) AS incident_count, avg(arrest_label) AS arrest_rate, avg(domestic_int)::DOUBLE AS domestic_rate
FROM clean GROUP BY ALL
""")

ARREST_RATE_BY_HOUR_SQL = with_clean("""
SELECT hour, CASE WHEN hour >= 20 OR hour <= 5 THEN 1 ELSE 0 END AS is_night,
       count(*) AS incident_count, avg(arrest_label) AS arrest_rate
FROM clean GROUP BY hour
""")

MONTHLY_CATEGORY_COUNTS_SQL = with_clean("""
SELECT year, month, primary_type, count(*) AS incident_count, avg(arrest_label) AS arrest_rate
FROM clean GROUP BY year, month, primary_type
""")

COUNT_BY_YEAR_CATEGORY_SQL = with_clean(
    "SELECT year, primary_type, count(*) AS count FROM clean GROUP BY year, primary_type"
)

TIME_BOUNDS_SQL = with_clean("SELECT min(date_ts) AS min_d, max(date_ts) AS max_d FROM clean")

DISTINCT_COUNTS_SQL = with_clean("""
SELECT count(*) AS rows,
       count(DISTINCT arrest_label) + COALESCE(max(CASE WHEN arrest_label IS NULL THEN 1 END), 0) AS distinct_labels,
       count(DISTINCT primary_type) + COALESCE(max(CASE WHEN primary_type IS NULL THEN 1 END), 0)
       AS distinct_categories
FROM clean
""")

BEAT_ARREST_RATE_CHANGES_SQL = with_clean("""
SELECT beat, year, incident_count, arrest_rate, prev_year, prev_count, prev_arrest_rate, arrest_rate - prev_arrest_rate AS rate_change
FROM (
  SELECT *, lag(year) OVER w AS prev_year, lag(incident_count) OVER w AS prev_count,
         lag(arrest_rate) OVER w AS prev_arrest_rate
  FROM (SELECT beat, year, count(*) AS incident_count, avg(arrest_label) AS arrest_rate FROM clean GROUP BY ALL) AS s
  WINDOW w AS (PARTITION BY beat ORDER BY year)
) AS t
WHERE prev_count IS NOT NULL
""")
