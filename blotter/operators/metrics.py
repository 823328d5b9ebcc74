"""Model evaluation over scored rows, grouped by any key (run, model, split).

All metrics are computed for every group at once in a few aggregations; no
group's rows are gathered into one task and nothing loops over groups on
the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions import ratio, ratio_or_zero
from blotter.schema import BASELINE_MODEL, TUNED_MODELS

GROUP = ["run_id", "model_name", "split"]


def roc_aucs(
    scored: DataFrame,
    labels: Sequence[str],
    group: Sequence[str] = GROUP,
    score: str = "probability",
    partitions: int | None = None,
) -> DataFrame:
    """Exact area under the ROC curve per group for several label columns, from one order of the scores.

    ``auc = sum over positives of (negatives scored lower + half the negatives
    scored equal) / (positives * negatives)``, null when a class is absent.
    Returns a struct of ``positives``, ``negatives`` and ``auc`` for each label column.

    Steps, each distributed:
    1. positives and negatives per (group, score level): hash aggregate;
    2. range-partition the levels by (group, score), so every partition holds
       a contiguous, similarly sized slice of each group's score order;
    3. inside each slice, a running sum of negatives below each level;
    4. per (group, slice): the partial numerator and the slice's negatives;
    5. per group: add each slice's positives times the negatives in earlier
       slices (a window over at most one row per slice).
    A group with billions of distinct scores is thus spread over all tasks.
    """
    g, every = list(group), range(len(labels))

    def each(make) -> list:
        return [c for i in every for c in make(i)]

    levels = scored.groupBy(*g, score).agg(*each(lambda i: [
        F.count_if(F.col(labels[i]) == F.lit(1.0)).alias(f"_pos{i}"),
        F.count_if(F.col(labels[i]) == F.lit(0.0)).alias(f"_neg{i}"),
    ]))
    ranged = (
        levels.repartitionByRange(partitions, *g, score) if partitions else levels.repartitionByRange(*g, score)
    ).withColumn("_slice", F.spark_partition_id())
    lower = Window.partitionBy(*g, "_slice").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.select("*", *[F.coalesce(F.sum(f"_neg{i}").over(lower), F.lit(0)).alias(f"_below{i}") for i in every])
    per_slice = local.groupBy(*g, "_slice").agg(*each(lambda i: [
        F.sum(F.col(f"_pos{i}") * (F.col(f"_below{i}") + F.col(f"_neg{i}") / F.lit(2.0))).alias(f"_num{i}"),
        F.sum(f"_pos{i}").alias(f"_p{i}"),
        F.sum(f"_neg{i}").alias(f"_n{i}"),
    ]))
    before = Window.partitionBy(*g).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    with_offset = per_slice.select("*", *[F.coalesce(F.sum(f"_n{i}").over(before), F.lit(0)).alias(f"_earlier{i}") for i in every])
    totals = with_offset.groupBy(*g).agg(*each(lambda i: [
        F.sum(F.col(f"_num{i}") + F.col(f"_p{i}") * F.col(f"_earlier{i}")).alias(f"_num{i}"),
        F.sum(f"_p{i}").cast("long").alias(f"_p{i}"),
        F.sum(f"_n{i}").cast("long").alias(f"_n{i}"),
    ]))

    def result(i: int):
        pos, neg = F.col(f"_p{i}"), F.col(f"_n{i}")
        auc = F.when((pos > 0) & (neg > 0), F.col(f"_num{i}") / (pos.cast("double") * neg.cast("double")))
        return F.struct(pos.alias("positives"), neg.alias("negatives"), auc.alias("auc")).alias(labels[i])

    return totals.select(*g, *map(result, every))


def roc_auc(
    scored: DataFrame,
    group: Sequence[str] = GROUP,
    score: str = "probability",
    label: str = "label",
    partitions: int | None = None,
) -> DataFrame:
    """``positives``, ``negatives`` and exact ``auc`` per group; see :func:`roc_aucs`."""
    return roc_aucs(scored, [label], group, score, partitions).select(*group, f"{label}.*")


def corrected_aucs(predictions: DataFrame, outcomes: DataFrame, group: Sequence[str] = GROUP) -> DataFrame:
    """Each model's AUC with the labels logged at scoring time and with today's.

    ``outcomes`` has one row per ``incident_id`` with its ``current`` label. Counts the scored rows,
    those without an outcome today (left out of all else) and those whose label has changed.
    """
    known = predictions.select(*group, "incident_id", "probability", F.col("label").alias("logged")).join(outcomes, "incident_id", "left")
    counts = known.groupBy(*group).agg(
        F.count("*").alias("scored_rows"), F.count_if(F.col("current").isNull()).alias("missing_rows"),
        F.count_if(F.col("current") != F.col("logged")).alias("changed_labels"),
    )
    aucs = roc_aucs(known.where("current IS NOT NULL"), ["logged", "current"], group)
    return counts.join(aucs, list(group), "left").select(
        *group, "scored_rows", "missing_rows", "changed_labels", F.col("logged.auc").alias("logged_auc"), F.col("current.auc").alias("current_auc")
    )


def confusion_counts(
    scored: DataFrame,
    group: Sequence[str] = GROUP,
    label: str = "label",
    predicted_positive=None,
) -> DataFrame:
    """tp, fp, fn, tn per group; ``predicted_positive`` defaults to ``prediction = 1``."""
    pred = F.col("prediction") == F.lit(1.0) if predicted_positive is None else predicted_positive
    pos = F.col(label) == F.lit(1.0)
    return scored.groupBy(*group).agg(
        F.count_if(pred & pos).alias("tp"),
        F.count_if(pred & ~pos).alias("fp"),
        F.count_if(~pred & pos).alias("fn"),
        F.count_if(~pred & ~pos).alias("tn"),
    )


def _f1(p, r):
    return ratio_or_zero(F.lit(2.0) * p * r, p + r)


def weighted_metrics(scored: DataFrame, group: Sequence[str] = GROUP, label: str = "label") -> DataFrame:
    """Support-weighted F1, precision and recall over both classes per group."""
    c = confusion_counts(scored, group, label)
    rows = F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")
    # class 1: predicted-1 = tp + fp, label-1 = tp + fn; class 0 symmetric.
    p1, r1 = ratio_or_zero("tp", F.col("tp") + F.col("fp")), ratio_or_zero("tp", F.col("tp") + F.col("fn"))
    p0, r0 = ratio_or_zero("tn", F.col("tn") + F.col("fn")), ratio_or_zero("tn", F.col("tn") + F.col("fp"))
    w1 = ratio_or_zero(F.col("tp") + F.col("fn"), rows)
    w0 = ratio_or_zero(F.col("tn") + F.col("fp"), rows)
    return c.select(
        *group,
        rows.alias("rows"),
        (w0 * _f1(p0, r0) + w1 * _f1(p1, r1)).alias("weighted_f1"),
        (w0 * p0 + w1 * p1).alias("weighted_precision"),
        (w0 * r0 + w1 * r1).alias("weighted_recall"),
    )


def binary_metrics(
    scored: DataFrame,
    group: Sequence[str] = GROUP,
    label: str = "label",
    score: str = "probability",
    threshold: float = 0.5,
) -> DataFrame:
    """Positive-class confusion counts, F1, precision and recall at ``score >= threshold``."""
    c = confusion_counts(scored, group, label, F.col(score) >= F.lit(threshold))
    precision = ratio_or_zero("tp", F.col("tp") + F.col("fp"))
    recall = ratio_or_zero("tp", F.col("tp") + F.col("fn"))
    return c.select(
        *group, "tp", "fp", "fn", "tn", _f1(precision, recall).alias("f1"),
        precision.alias("precision"), recall.alias("recall"),
    )


def _accuracy_bounds(replicates: int, ranks: Sequence[int], seed: int):
    """Ranked accuracies of resamples, drawn from the number of rows and of right ones among them."""

    @F.pandas_udf("array<double>")
    def bounds(rows: pd.Series, right: pd.Series, key: pd.Series) -> pd.Series:
        drawn = (np.sort(np.random.default_rng([seed, k % 2**63]).binomial(n, r / n, replicates)) / n for n, r, k in zip(rows, right, key, strict=True))
        return pd.Series([[float(x[i - 1]) for i in ranks] for x in drawn], dtype=object)

    return bounds


def bootstrap_accuracy_ci(
    scored: DataFrame,
    group: Sequence[str] = ("run_id", "model_name"),
    label: str = "label",
    replicates: int = 100,
    seed: int = 42,
    lower_rank: int = 3,
    upper_rank: int = 98,
    min_rows: int = 50,
) -> DataFrame:
    """Percentile bootstrap interval of accuracy per group.

    The number of right rows in a resample of n rows depends only on n and on the share of right
    rows, and is binomial. So rows are counted once per group, and the resamples are drawn from
    the counts, seeded by the group. The bounds are the ``lower_rank``-th and ``upper_rank``-th
    smallest accuracies; both are null below ``min_rows`` rows.
    """
    counts = scored.groupBy(*group).agg(
        F.count(F.lit(1)).alias("test_rows"), F.count_if(F.col("prediction") == F.col(label)).alias("_right")
    )
    drawn = _accuracy_bounds(replicates, (lower_rank, upper_rank), seed)("test_rows", "_right", F.xxhash64(*group))
    enough = F.col("test_rows") >= min_rows
    return counts.withColumn("_ci", drawn).select(
        *group, "test_rows", ratio("_right", "test_rows").alias("accuracy"),
        F.when(enough, F.col("_ci")[0]).alias("ci_low"), F.when(enough, F.col("_ci")[1]).alias("ci_high"),
    )


def model_position(models: Sequence[str] = TUNED_MODELS, name: str = "model_name"):
    """Position of a model in the tie-break order; null for models outside it."""
    expr = F.lit(None).cast("int")
    for i, m in reversed(list(enumerate(models))):
        expr = F.when(F.col(name) == F.lit(m), F.lit(i)).otherwise(expr)
    return expr


def rank_models(aucs: DataFrame, run: str = "run_id", auc: str = "test_auc") -> DataFrame:
    """Dense rank by AUC descending within each run; null AUCs share the last rank."""
    w = Window.partitionBy(run).orderBy(F.col(auc).desc_nulls_last())
    return aucs.withColumn("auc_rank", F.dense_rank().over(w))


def select_best_model(
    aucs: DataFrame,
    run: str = "run_id",
    auc: str = "test_auc",
    candidates: Sequence[str] = TUNED_MODELS,
) -> DataFrame:
    """Per run, the candidate with the highest AUC (null counts as -1); ties to the earlier candidate."""
    pos = model_position(candidates)
    ranked = (
        aucs.withColumn("_pos", pos)
        .filter(F.col("_pos").isNotNull())
        .withColumn(
            "_r",
            F.row_number().over(
                Window.partitionBy(run).orderBy(F.coalesce(F.col(auc), F.lit(-1.0)).desc(), F.col("_pos"))
            ),
        )
    )
    return ranked.filter(F.col("_r") == 1).select(
        run, F.col("model_name").alias("best_model_name"), F.col(auc).alias("best_test_auc")
    )


def model_leaderboard(
    aucs: DataFrame,
    run: str = "run_id",
    auc: str = "test_auc",
    reference_model: str = "logistic_regression",
    candidates: Sequence[str] = TUNED_MODELS,
) -> DataFrame:
    """Winner flag, dense AUC rank, gap to the run's best and lift over the reference model.

    Every measure is a window over the run's few model rows, all sharing one
    partitioning, so the AUCs are computed once and no join is needed. The
    winner follows ``select_best_model``: candidates first, then AUC with
    null as -1, then the candidate order.
    """
    w = Window.partitionBy(run)
    pos = model_position(candidates)
    winner_order = Window.partitionBy(run).orderBy(
        F.when(pos.isNull(), F.lit(1)).otherwise(F.lit(0)),
        F.coalesce(F.col(auc), F.lit(-1.0)).desc(),
        pos,
    )
    ranked = rank_models(aucs, run, auc).withColumns(
        {
            "_best_auc": F.max(auc).over(w),
            "_ref_auc": F.max(F.when(F.col("model_name") == F.lit(reference_model), F.col(auc))).over(w),
            "_first": F.row_number().over(winner_order),
        }
    )
    own = F.col(auc)
    winner = (F.col("_first") == 1) & pos.isNotNull()
    return ranked.select(
        run,
        "model_name",
        auc,
        F.when(winner, F.lit(1)).otherwise(F.lit(0)).alias("best_model"),
        "auc_rank",
        F.when(own.isNotNull(), F.col("_best_auc") - own).alias("auc_gap_vs_best"),
        F.when(own.isNotNull(), own - F.coalesce(F.col("_ref_auc"), F.lit(0.0))).alias("auc_lift_vs_logreg"),
    )


def test_aucs(scored: DataFrame, run: str = "run_id") -> DataFrame:
    """(run, model, test_auc) for every model with test rows."""
    return roc_auc(scored.filter(F.col("split") == F.lit("test")), [run, "model_name"]).select(
        run, "model_name", F.col("auc").alias("test_auc")
    )


def expected_gain(scored: DataFrame, run: str = "run_id") -> DataFrame:
    """Test positives times recall: weighted recall (``expected_gain``) and positive-class recall."""
    test = scored.filter(F.col("split") == F.lit("test"))
    g = [run, "model_name"]
    weighted = weighted_metrics(test, g).select(*g, "weighted_recall")
    binary = binary_metrics(test, g).select(*g, (F.col("tp") + F.col("fn")).alias("test_positive_rows"), "recall")
    joined = weighted.join(binary, g)
    return joined.select(
        *g,
        "test_positive_rows",
        (F.col("weighted_recall") * F.col("test_positive_rows")).alias("expected_gain"),
        (F.col("recall") * F.col("test_positive_rows")).alias("positive_gain"),
    )


__all__ = [
    "BASELINE_MODEL",
    "binary_metrics",
    "bootstrap_accuracy_ci",
    "confusion_counts",
    "expected_gain",
    "model_leaderboard",
    "rank_models",
    "roc_auc",
    "select_best_model",
    "test_aucs",
    "weighted_metrics",
]


def calibration(
    scored: DataFrame,
    group: Sequence[str] = GROUP,
    score: str = "probability",
    label: str = "label",
    bins: int = 10,
) -> DataFrame:
    """Per group and fixed-width probability bin: rows, mean predicted probability, observed rate.

    Bins are ``[i / bins, (i + 1) / bins)``, with a probability of 1 in the
    last bin. Fixed-width bins keep this a single grouped aggregation, with
    no per-model sort or quantile window.
    """
    b = F.least(F.floor(F.col(score) * F.lit(bins)), F.lit(bins - 1)).cast("int")
    return scored.groupBy(*group, b.alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(score).alias("mean_probability"),
        F.avg(label).alias("observed_rate"),
    )
