"""Data-quality measures: counts, distinct ids, duplicates, null times, flag rates, time bounds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUALITY_MEASURES = [
    "row_count",
    "distinct_ids",
    "duplicate_id_count",
    "null_date_count",
    "arrest_rate",
    "domestic_rate",
    "min_date",
    "max_date",
]


def _measures(key: str, ts: str, approx_rsd: float | None = None) -> list[Column]:
    distinct = (
        F.count_distinct(F.col(key)) if approx_rsd is None else F.approx_count_distinct(F.col(key), approx_rsd)
    )
    return [
        F.count(F.lit(1)).alias("row_count"),
        distinct.alias("distinct_ids"),
        F.count_if(F.col(ts).isNull()).alias("null_date_count"),
        F.avg("arrest_label").alias("arrest_rate"),
        F.avg("domestic_int").alias("domestic_rate"),
        F.min(ts).alias("min_date"),
        F.max(ts).alias("max_date"),
    ]


def _finish(df: DataFrame, period_col: str) -> DataFrame:
    dup = F.col("row_count") - F.col("distinct_ids")
    return df.withColumn("duplicate_id_count", dup).select(period_col, *QUALITY_MEASURES)


def quality_overall(
    df: DataFrame, key: str = "id", ts: str = "date_ts", period_col: str = "period", label: str = "ALL"
) -> DataFrame:
    """Exactly one row with ``period_col = label``, also on empty input."""
    agg = df.agg(*_measures(key, ts)).withColumn(period_col, F.lit(label))
    return _finish(agg, period_col)


def quality_by_period(
    df: DataFrame, period: str = "year", key: str = "id", ts: str = "date_ts", period_col: str = "period"
) -> DataFrame:
    """One row per period value, the period as its decimal text; a null period stays null.

    Distinct ids are counted within each period. Spark plans the single
    distinct count as two aggregation steps keyed by (period, id), both with
    map-side partial aggregation.
    """
    agg = df.groupBy(F.col(period).cast("string").alias(period_col)).agg(*_measures(key, ts))
    return _finish(agg, period_col)


def quality_report(
    df: DataFrame, period: str = "year", key: str = "id", ts: str = "date_ts", period_col: str = "period"
) -> DataFrame:
    """Per-period rows followed by the overall ``ALL`` row (union by name)."""
    return quality_by_period(df, period, key, ts, period_col).unionByName(
        quality_overall(df, key, ts, period_col)
    )


def approx_quality_by_period(
    df: DataFrame,
    period: str = "year",
    key: str = "id",
    ts: str = "date_ts",
    period_col: str = "period",
    rsd: float = 0.01,
) -> DataFrame:
    """``quality_by_period`` with HyperLogLog++ distinct ids (relative error ``rsd``).

    The sketch aggregates in fixed memory per group, so no (period, id)
    shuffle is needed; use it when exact distinct counts are too costly.
    """
    agg = df.groupBy(F.col(period).cast("string").alias(period_col)).agg(*_measures(key, ts, approx_rsd=rsd))
    return agg.select(
        period_col,
        "row_count",
        F.col("distinct_ids").alias("approx_distinct_ids"),
        F.greatest(F.col("row_count") - F.col("distinct_ids"), F.lit(0)).alias("approx_duplicate_id_count"),
        "null_date_count",
        "arrest_rate",
        "domestic_rate",
        "min_date",
        "max_date",
    )
