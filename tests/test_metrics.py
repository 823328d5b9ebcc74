"""Evaluation operators against brute force and published golden values."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from blotter.operators import metrics


def _brute_auc(rows):
    pos = [s for s, y in rows if y == 1.0]
    neg = [s for s, y in rows if y == 0.0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def _scored(spark, groups):
    rows = [(g, float(s), float(y)) for g, pairs in groups.items() for s, y in pairs]
    return spark.createDataFrame(rows, "g string, probability double, label double")


def test_exact_auc_matches_brute_force_with_ties_and_one_class_groups(spark):
    rnd = random.Random(7)
    groups = {
        "ties": [(rnd.choice([0.1, 0.2, 0.2, 0.5, 0.9]), float(rnd.random() < 0.3)) for _ in range(300)],
        "spread": [(rnd.random(), float(rnd.random() < 0.5)) for _ in range(500)],
        "one_class": [(rnd.random(), 1.0) for _ in range(20)],
        "single": [(0.4, 1.0), (0.4, 0.0)],
    }
    got = {r["g"]: r for r in metrics.roc_auc(_scored(spark, groups), ["g"], partitions=5).collect()}
    for g, pairs in groups.items():
        want = _brute_auc(pairs)
        assert (got[g]["auc"] is None) == (want is None)
        if want is not None:
            assert got[g]["auc"] == pytest.approx(want, abs=1e-12)
    assert got["one_class"]["negatives"] == 0


def test_auc_is_independent_of_partitioning_and_reverses(spark):
    rnd = random.Random(3)
    pairs = [(round(rnd.random(), 2), float(rnd.random() < 0.4)) for _ in range(400)]
    df = _scored(spark, {"a": pairs})
    a = [metrics.roc_auc(df, ["g"], partitions=n).first()["auc"] for n in (1, 3, 16)]
    assert a[0] == pytest.approx(a[1], abs=1e-12) and a[0] == pytest.approx(a[2], abs=1e-12)
    flipped = df.withColumn("probability", -F.col("probability"))
    assert metrics.roc_auc(flipped, ["g"]).first()["auc"] == pytest.approx(1 - a[0], abs=1e-12)


def test_weighted_metrics_golden_case(spark):
    # 3,182 test rows, 512 positive, every row predicted negative.
    rows = [(1.0, 0.0)] * 512 + [(0.0, 0.0)] * (3182 - 512)
    df = spark.createDataFrame(rows, "label double, prediction double").withColumn("g", F.lit(1))
    r = metrics.weighted_metrics(df, ["g"]).first()
    assert r["weighted_f1"] == pytest.approx(0.765681, abs=1e-6)
    assert r["weighted_precision"] == pytest.approx(0.704080, abs=1e-6)
    assert r["weighted_recall"] == pytest.approx(0.839095, abs=1e-6)


def test_binary_metrics_golden_case_and_zero_denominators(spark):
    rows = [(1.0, 0.9)] * 170 + [(0.0, 0.8)] * 26 + [(1.0, 0.1)] * 342 + [(0.0, 0.2)] * 10
    df = spark.createDataFrame(rows, "label double, probability double").withColumn("g", F.lit("a"))
    none_positive = spark.createDataFrame([(1.0, 0.4), (0.0, 0.1)], "label double, probability double")
    df = df.unionByName(none_positive.withColumn("g", F.lit("b")))
    got = {r["g"]: r for r in metrics.binary_metrics(df, ["g"]).collect()}
    assert got["a"]["f1"] == pytest.approx(0.480226, abs=1e-6)
    assert got["a"]["precision"] == pytest.approx(0.867347, abs=1e-6)
    assert got["a"]["recall"] == pytest.approx(0.332031, abs=1e-6)
    assert (got["b"]["precision"], got["b"]["recall"], got["b"]["f1"]) == (0.0, 0.0, 0.0)


def test_leaderboard_golden_case_and_null_aucs(spark):
    rows = [
        (1, "baseline_logistic", 0.8046823794),
        (1, "gbt", 0.8045221793),
        (1, "logistic_regression", 0.7998057848),
        (1, "random_forest", 0.7934),
        (2, "logistic_regression", None),
        (2, "random_forest", None),
        (2, "gbt", None),
        (2, "baseline_logistic", 0.6),
    ]
    aucs = spark.createDataFrame(rows, "run_id long, model_name string, test_auc double")
    board = {(r["run_id"], r["model_name"]): r for r in metrics.model_leaderboard(aucs).collect()}
    gbt = board[(1, "gbt")]
    assert gbt["best_model"] == 1 and gbt["auc_rank"] == 2
    assert gbt["auc_gap_vs_best"] == pytest.approx(0.000160, abs=1e-6)
    assert gbt["auc_lift_vs_logreg"] == pytest.approx(0.004716, abs=1e-6)
    assert board[(1, "baseline_logistic")]["best_model"] == 0
    # All tuned AUCs null: the earliest family wins, nulls share the last rank.
    assert board[(2, "logistic_regression")]["best_model"] == 1
    assert board[(2, "gbt")]["auc_rank"] == 2 and board[(2, "baseline_logistic")]["auc_rank"] == 1
    assert board[(2, "gbt")]["auc_gap_vs_best"] is None


def test_bootstrap_interval_is_seeded_and_brackets_accuracy(spark):
    rnd = random.Random(11)
    rows = [(1, "m", i, 1.0, float(rnd.random() < 0.8)) for i in range(400)]
    rows += [(1, "small", i, 1.0, 1.0) for i in range(49)]
    df = spark.createDataFrame(rows, "run_id long, model_name string, incident_id long, label double, prediction double")
    first = {r["model_name"]: r for r in metrics.bootstrap_accuracy_ci(df).collect()}
    again = {r["model_name"]: r for r in metrics.bootstrap_accuracy_ci(df.repartition(3)).collect()}
    m = first["m"]
    assert (m["ci_low"], m["ci_high"]) == (again["m"]["ci_low"], again["m"]["ci_high"])
    s = (m["accuracy"] * (1 - m["accuracy"]) / m["test_rows"]) ** 0.5
    assert m["ci_low"] <= m["accuracy"] <= m["ci_high"]
    assert abs(m["ci_low"] - (m["accuracy"] - 1.96 * s)) <= 0.8 * s + 1 / m["test_rows"]
    assert abs(m["ci_high"] - (m["accuracy"] + 1.96 * s)) <= 0.8 * s + 1 / m["test_rows"]
    assert first["small"]["ci_low"] is None and first["small"]["ci_high"] is None


def test_select_best_model_ties_go_to_the_earlier_family(spark):
    rows = [(1, "gbt", 0.7), (1, "random_forest", 0.7), (1, "logistic_regression", 0.6), (1, "baseline_logistic", 0.9)]
    aucs = spark.createDataFrame(rows, "run_id long, model_name string, test_auc double")
    assert metrics.select_best_model(aucs).first()["best_model_name"] == "random_forest"


def test_bootstrap_on_logged_predictions_meets_the_error_bound(spark, small):
    from blotter.plans.evaluation import bootstrap_accuracy_ci

    for r in bootstrap_accuracy_ci(spark, small).collect():
        if r["test_rows"] < 50:
            assert r["ci_low"] is None
            continue
        s = (r["accuracy"] * (1 - r["accuracy"]) / r["test_rows"]) ** 0.5
        assert 0.0 <= r["ci_low"] <= r["accuracy"] <= r["ci_high"] <= 1.0
        assert abs(r["ci_low"] - (r["accuracy"] - 1.96 * s)) <= 0.8 * s + 1 / r["test_rows"]
        assert abs(r["ci_high"] - (r["accuracy"] + 1.96 * s)) <= 0.8 * s + 1 / r["test_rows"]


def test_models_are_judged_by_logged_and_by_current_labels(spark):
    rnd = random.Random(9)
    rows = [(1, m, "test", i, float(rnd.random() < 0.4), rnd.randrange(20) / 20) for m in ("a", "b") for i in range(80)]
    rows.append((2, "a", "test", 3, 1.0, 0.5))
    today = {i: float(rnd.random() < 0.5) for i in range(70)}
    outcomes = spark.createDataFrame(list(today.items()), "incident_id long, current double")
    predictions = spark.createDataFrame(rows, "run_id long, model_name string, split string, incident_id long, label double, probability double")
    found = {(r.run_id, r.model_name): r for r in metrics.corrected_aucs(predictions, outcomes).collect()}
    for model in ("a", "b"):
        own = [r for r in rows if r[:2] == (1, model)]
        row = found[1, model]
        assert (row.scored_rows, row.missing_rows, row.changed_labels) == (80, 10, sum(today.get(r[3], r[4]) != r[4] for r in own))
        assert row.logged_auc == pytest.approx(_brute_auc([(r[5], r[4]) for r in own if r[3] in today]))
        assert row.current_auc == pytest.approx(_brute_auc([(r[5], today[r[3]]) for r in own if r[3] in today]))
    assert (found[2, "a"].logged_auc, found[2, "a"].current_auc) == (None, None)
