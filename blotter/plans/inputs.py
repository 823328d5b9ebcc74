"""Shared inputs of the jobs: raw and clean incidents, the dimension and the stored dataset."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter import schema
from blotter.config import fresh_work_path, raise_unless_missing, work_path
from blotter.operators.cleaning import clean_incidents, parse_incidents
from blotter.sources import read_stored_incidents, read_table, table_path, write_partitioned


def raw_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "incidents")


def parsed_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row with parsed time, calendar parts and flags; nothing dropped."""
    return parse_incidents(raw_incidents(spark, tables_dir))


def clean(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """The clean incident table (one row per id), with ``updated_on`` kept.

    With ``columns``, only those (and the id) are produced and shuffled.
    """
    return clean_incidents(raw_incidents(spark, tables_dir), columns=columns or None)


def crime_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "crime_families")


def store_clean(spark: SparkSession, tables_dir: str, path: str | None = None) -> str:
    """Write the clean incidents as Parquet partitioned by year then category; return the path."""
    target = path or fresh_work_path(spark, "incidents-clean")
    write_partitioned(clean(spark, tables_dir), target, schema.PARTITION_COLUMNS)
    return target


def source_version(spark: SparkSession, path: str) -> str:
    """A name for the present content of a table: its files with their sizes and times of change."""
    # Only the listing is read; the content column is pruned.
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path)
    found = files.agg(F.count("*"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
    return f"{found[0]}-{found[1] or 0}"


def shared_store(spark: SparkSession, tables_dir: str) -> str:
    """Path of the stored clean incidents, written once for each version of the feed.

    An index beside the stores lists finished ones only, so a store that a failed job left unfinished
    is never read. Readers share these stores; jobs that change a store write one of their own.
    """
    version = source_version(spark, table_path(tables_dir, "incidents"))
    index, columns = work_path(spark, "stores", "index"), "version string, path string"
    try:
        found = spark.read.schema(columns).parquet(index).where(F.col("version") == version).agg(F.min("path")).first()[0]
    except AnalysisException as error:
        raise_unless_missing(error)
        found = None
    if found is None:
        found = store_clean(spark, tables_dir)
        spark.createDataFrame([(version, found)], columns).coalesce(1).write.mode("append").parquet(index)
    return found


def stored_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean incidents written as the stored dataset and read back with its declared schema."""
    return read_stored_incidents(spark, shared_store(spark, tables_dir))


# DuckDB SQL pieces shared by the reference queries ------------------------------------------

# The parsed time of `date`, one accepted layout at a time (the same layouts as the jobs).
PARSED_TIME_SQL = r"""COALESCE(
    CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}')
         THEN try_strptime(date, '%Y-%m-%dT%H:%M:%S.%g') END,
    CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
         THEN try_strptime(date, '%Y-%m-%dT%H:%M:%S') END,
    CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(date, '%Y-%m-%d %H:%M:%S') END,
    CASE WHEN regexp_full_match(date, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} [AP]M')
         THEN try_strptime(date, '%m/%d/%Y %I:%M:%S %p') END)"""

# Every incidents row with its parsed time, calendar parts and flags.
PARSED_INCIDENTS_SQL = f"""
SELECT p.*, CAST(year(date_ts) AS INTEGER) AS year, CAST(month(date_ts) AS INTEGER) AS month,
       CAST(hour(date_ts) AS INTEGER) AS hour,
       CASE WHEN lower(arrest) = 'true' THEN 1.0 ELSE 0.0 END::DOUBLE AS arrest_label,
       CASE WHEN lower(domestic) = 'true' THEN 1 ELSE 0 END::INTEGER AS domestic_int
FROM (SELECT *, CAST({PARSED_TIME_SQL} AS TIMESTAMP) AS date_ts FROM incidents) AS p
"""

# The clean incidents: complete rows, latest version per id, id as text.
CLEAN_INCIDENTS_SQL = f"""
SELECT CAST(id AS VARCHAR) AS id, date, primary_type, arrest, domestic, district, beat,
       date_ts, year, month, hour, arrest_label, domestic_int, timezone('UTC', updated_on) AS updated_on
FROM ({PARSED_INCIDENTS_SQL}) AS parsed
WHERE id IS NOT NULL AND date_ts IS NOT NULL AND primary_type IS NOT NULL
  AND district IS NOT NULL AND beat IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_on DESC) = 1
"""


def with_clean(body: str) -> str:
    """A reference query over a ``clean`` CTE of clean incidents."""
    return f"WITH clean AS ({CLEAN_INCIDENTS_SQL})\n{body}"


def with_parsed(body: str) -> str:
    """A reference query over a ``parsed`` CTE of every raw row, parsed."""
    return f"WITH parsed AS ({PARSED_INCIDENTS_SQL})\n{body}"
