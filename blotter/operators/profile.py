"""The timed aggregations over the stored dataset (profiling and scaling jobs)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions import fast_uniform

WEAK_SCALING_SALT = "weak-scaling"


def count_by(df: DataFrame, *keys: str) -> DataFrame:
    """Rows per group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def mean_label_by(df: DataFrame, *keys: str, label: str = "arrest_label") -> DataFrame:
    """Mean label per group."""
    return df.groupBy(*keys).agg(F.avg(label).alias(f"avg_{label}"))


def sampled_mean_label_by(
    df: DataFrame,
    fraction: float = 0.25,
    seed: int = 42,
    key: str = "id",
    period: str = "year",
    label: str = "arrest_label",
) -> DataFrame:
    """Mean label and sample size per period over a seeded, key-hashed row sample."""
    sampled = df.filter(fast_uniform(key, seed, WEAK_SCALING_SALT) < F.lit(fraction))
    return sampled.groupBy(period).agg(
        F.avg(label).alias(f"avg_{label}"), F.count(F.lit(1)).alias("sampled_rows")
    )
