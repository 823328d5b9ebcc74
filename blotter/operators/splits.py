"""Bounds, samples and train / validation / test splits for model work.

All random choices hash the incident id with a seed and a purpose-specific
salt, so reruns, recomputed tasks and repartitioning give the same rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions import ratio_or_zero, uniform
from blotter.schema import TUNED_MODELS

SAMPLE_SALT = "sample"
SPLIT_SALT = "split"
SPLITS = ["train", "val", "test"]


def _instant(value: str | datetime):
    """A timestamp literal read as wall-clock time in the session zone."""
    text = value.strftime("%Y-%m-%d %H:%M:%S.%f") if isinstance(value, datetime) else str(value)
    return F.to_timestamp(F.lit(text))


def time_range_filter(
    df: DataFrame, lo: str | datetime | None = None, hi: str | datetime | None = None, ts: str = "date_ts"
) -> DataFrame:
    """Rows with ``lo < ts <= hi``; a missing end is unbounded."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col(ts) > _instant(lo))
    if hi is not None:
        cond = cond & (F.col(ts) <= _instant(hi))
    return df.filter(cond)


def time_bounds(df: DataFrame, ts: str = "date_ts") -> DataFrame:
    """One row: earliest and latest time (both null on empty input)."""
    return df.agg(F.min(ts).alias("min_d"), F.max(ts).alias("max_d"))


def distinct_counts(df: DataFrame, label: str = "arrest_label", category: str = "primary_type") -> DataFrame:
    """One row: rows, distinct labels and distinct categories (null counts as one value)."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(label)).alias("distinct_labels"),
        F.count_distinct(F.struct(category)).alias("distinct_categories"),
    )


def sample_with_floor(
    df: DataFrame, fraction: float = 0.05, seed: int = 42, floor: int = 200, key: str = "id"
) -> DataFrame:
    """A seeded Bernoulli row sample; all rows when fewer than ``floor`` are drawn.

    The sample size is a scalar subquery, so the plan stays lazy and the
    decision is made once per execution. The input is evaluated twice (for
    the size and for the rows): checkpoint an expensive input first, as the
    model report does.
    """
    drawn = uniform(key, seed, SAMPLE_SALT) < F.lit(fraction)
    size = df.filter(drawn).select(F.count(F.lit(1))).scalar()
    return df.filter(drawn | (size < F.lit(floor)))


def random_split_label(
    key: str = "id", seed: int = 42, weights: Sequence[float] = (0.70, 0.15, 0.15), names: Sequence[str] = SPLITS
) -> Column:
    """A split name per row, drawn independently with the given probabilities."""
    u = uniform(key, seed, SPLIT_SALT)
    edges, total = [], 0.0
    for w in weights[:-1]:
        total += w
        edges.append(total)
    label = F.lit(names[-1])
    for edge, name in reversed(list(zip(edges, names))):
        label = F.when(u < F.lit(edge), F.lit(name)).otherwise(label)
    return label


def random_split(df: DataFrame, seed: int = 42, key: str = "id", out: str = "split") -> DataFrame:
    """Seeded 70/15/15 split into train, val and test."""
    return df.withColumn(out, random_split_label(key, seed))


def temporal_split(
    df: DataFrame,
    ts: str = "date_ts",
    cuts: Sequence[float] = (0.70, 0.85),
    min_rows: Sequence[int] = (5, 2, 2),
    seed: int = 42,
    key: str = "id",
    out: str = "split",
) -> DataFrame:
    """Split at fractions of the time span (not of the rows); a row on a cut goes earlier.

    Falls back to ``random_split`` when the span is empty or a split has too
    few rows. The bounds and the three split sizes are one-row aggregates;
    cut points are computed in integer microseconds.
    """
    micros = F.unix_micros(F.col(ts).cast("timestamp"))
    bounds = df.agg(F.min(micros).alias("lo"), F.max(micros).alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None or lo == hi:
        return df.withColumn(out, random_split_label(key, seed))
    cut1 = lo + math.floor(cuts[0] * (hi - lo) + 0.5)
    cut2 = lo + math.floor(cuts[1] * (hi - lo) + 0.5)
    by_time = (
        F.when(micros <= F.lit(cut1), F.lit("train"))
        .when(micros <= F.lit(cut2), F.lit("val"))
        .otherwise(F.lit("test"))
    )
    sizes = df.agg(*[F.count_if(by_time == F.lit(s)).alias(s) for s in SPLITS]).first()
    if any(sizes[s] < m for s, m in zip(SPLITS, min_rows)):
        return df.withColumn(out, random_split_label(key, seed))
    return df.withColumn(out, by_time)


def split_profile(df: DataFrame, split: str = "split", label: str = "arrest_label") -> DataFrame:
    """Exactly three rows (train, val, test): rows, positive rows, positive rate (0.0 if empty).

    One global aggregate, which always yields a row, unpivoted with ``stack``.
    """
    aggs = []
    for s in SPLITS:
        aggs += [
            F.count_if(F.col(split) == F.lit(s)).alias(f"{s}_rows"),
            F.count_if((F.col(split) == F.lit(s)) & (F.col(label) == F.lit(1.0))).alias(f"{s}_pos"),
        ]
    wide = df.agg(*aggs)
    stacked = wide.select(
        F.expr(
            "stack(3, "
            + ", ".join(f"'{s}', {s}_rows, {s}_pos" for s in SPLITS)
            + ") AS (split, rows, positive_rows)"
        )
    )
    return stacked.withColumn("positive_rate", ratio_or_zero("positive_rows", "rows"))


def trainability_guard(
    train: DataFrame,
    min_rows: int = 200,
    label: str = "arrest_label",
    category: str = "primary_type",
    models: Sequence[str] = TUNED_MODELS,
) -> DataFrame:
    """One status row per model family: ``trainable`` or ``not_trained_tiny_data``."""
    stats = train.agg(
        F.count(F.lit(1)).alias("train_rows"),
        F.count_distinct(F.struct(label)).alias("distinct_labels"),
        F.count_distinct(F.struct(category)).alias("distinct_categories"),
    )
    allowed = (
        (F.col("train_rows") >= min_rows) & (F.col("distinct_labels") >= 2) & (F.col("distinct_categories") >= 2)
    )
    return stats.select(
        F.explode(F.array(*[F.lit(m) for m in models])).alias("model_name"),
        F.when(allowed, F.lit("trainable")).otherwise(F.lit("not_trained_tiny_data")).alias("model_status"),
        "train_rows",
        "distinct_labels",
        "distinct_categories",
    )
