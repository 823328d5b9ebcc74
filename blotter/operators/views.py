"""Dashboard queries: small filter / group / aggregate / sort presets over the reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Years shown by the quality-trend sheets, as text.
DASHBOARD_YEARS = ["2024", "2025", "2026"]

# Categories summed by the crime-trend sheet.
TREND_CATEGORIES = [
    "ARSON",
    "ASSAULT",
    "BATTERY",
    "BURGLARY",
    "CRIMINAL DAMAGE",
    "CRIMINAL SEXUAL ASSAULT",
    "DECEPTIVE PRACTICE",
    "INTIMIDATION",
    "MOTOR VEHICLE THEFT",
    "NON-CRIMINAL",
    "OFFENSE INVOLVING CHILDREN",
]


def summarize(
    df: DataFrame,
    by: Sequence[str],
    measures: dict[str, Column],
    where: Column | None = None,
    order: Sequence[Column] | None = None,
) -> DataFrame:
    """``filter -> groupBy -> agg -> orderBy``: the shape of every dashboard sheet."""
    filtered = df if where is None else df.filter(where)
    out = filtered.groupBy(*by).agg(*[m.alias(name) for name, m in measures.items()])
    return out.orderBy(*order) if order else out


def record_counts(quality: DataFrame, years: Sequence[str] = DASHBOARD_YEARS) -> DataFrame:
    return summarize(quality, ["year"], {"record_count": F.sum("row_count")}, F.col("year").isin(*years))


def outcome_rate(quality: DataFrame, years: Sequence[str] = DASHBOARD_YEARS) -> DataFrame:
    return summarize(quality, ["year"], {"arrest_rate": F.avg("arrest_rate")}, F.col("year").isin(*years))


def flag_rate(quality: DataFrame, years: Sequence[str] = DASHBOARD_YEARS) -> DataFrame:
    return summarize(quality, ["year"], {"domestic_rate": F.avg("domestic_rate")}, F.col("year").isin(*years))


def _desc_then_name(measure: str, name: str):
    return [F.col(measure).desc_nulls_last(), F.col(name).asc()]


def per_model_mean(metrics: DataFrame, source: str, out: str) -> DataFrame:
    """Mean of a metric per model, highest first, ties by model name."""
    return summarize(metrics, ["model_name"], {out: F.avg(source)}, order=_desc_then_name(out, "model_name"))


def precision_recall(metrics: DataFrame) -> DataFrame:
    return summarize(
        metrics,
        ["model_name"],
        {"avg_test_precision": F.avg("weighted_precision"), "avg_test_recall": F.avg("weighted_recall")},
    )


def top_categories(trend: DataFrame, lo: int | None = None, hi: int | None = None) -> DataFrame:
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col("year") >= lo)
    if hi is not None:
        cond = cond & (F.col("year") <= hi)
    return summarize(
        trend, ["primary_type"], {"total_count": F.sum("crime_count")}, cond,
        _desc_then_name("total_count", "primary_type"),
    )


def category_trend(trend: DataFrame, categories: Sequence[str] = TREND_CATEGORIES) -> DataFrame:
    return summarize(
        trend, ["year"], {"total_count": F.sum("crime_count")}, F.col("primary_type").isin(*categories),
        [F.col("year")],
    )


def category_share(trend: DataFrame) -> DataFrame:
    return summarize(
        trend, ["primary_type"], {"avg_share_pct": F.avg("crime_share_pct")},
        order=_desc_then_name("avg_share_pct", "primary_type"),
    )


def runtime_by_workers(scaling: DataFrame, test_type: str) -> DataFrame:
    return summarize(
        scaling, ["workers"], {"avg_runtime_sec": F.avg("runtime_sec")}, F.col("test_type") == F.lit(test_type),
        [F.col("workers")],
    )


def strong_efficiency(scaling: DataFrame) -> DataFrame:
    return summarize(
        scaling, ["workers"], {"sum_efficiency": F.sum("efficiency")},
        F.col("test_type") == F.lit("strong_scaling"), [F.col("workers")],
    )


def cost_growth(scaling: DataFrame) -> DataFrame:
    return summarize(
        scaling, ["test_type", "workers"], {"sum_cost_index": F.sum("cost_index")},
        order=[F.col("test_type"), F.col("workers")],
    )
