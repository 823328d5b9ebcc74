"""Run analytics over job timing logs: cost, throughput, speedup and efficiency."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions import ratio

STRONG = "strong_scaling"
WEAK = "weak_scaling"

SCALING_COLUMNS = [
    "run_id", "job", "test_type", "workers", "data_fraction", "runtime_sec",
    "cost_index", "bottleneck_hint", "speedup", "efficiency", "throughput_proxy",
]


def run_cost(timings: DataFrame) -> DataFrame:
    """``cost_index = runtime * workers`` and ``throughput_proxy = data_fraction / runtime``."""
    return timings.withColumns(
        {
            "cost_index": F.col("runtime_sec") * F.col("workers"),
            "throughput_proxy": ratio("data_fraction", "runtime_sec"),
        }
    )


def scaling_efficiency(timings: DataFrame, run: str = "run_id") -> DataFrame:
    """Speedup against the run's one-worker strong row, and speedup per worker; strong rows only.

    The one-worker runtime is found with a window over the run's rows (a
    handful per run), not a self-join.
    """
    base = F.max(
        F.when((F.col("test_type") == F.lit(STRONG)) & (F.col("workers") == F.lit(1)), F.col("runtime_sec"))
    ).over(Window.partitionBy(run))
    strong = F.col("test_type") == F.lit(STRONG)
    speedup = F.when(strong, ratio(base, "runtime_sec"))
    return timings.withColumn("speedup", speedup).withColumn(
        "efficiency", F.when(strong, ratio("speedup", "workers"))
    )


def scaling_report(timings: DataFrame) -> DataFrame:
    """One row per logged (run, test type, workers); exact duplicate rows count once."""
    unique = timings.distinct()
    return unique.transform(run_cost).transform(scaling_efficiency).select(*SCALING_COLUMNS)
