"""Dashboard views, yearly change, expected gain and plain counts on hand-made rows with known results."""

from __future__ import annotations

import datetime as dt

import pytest

from blotter.operators import metrics, profile, splits, trends, views


def _rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def test_quality_views_take_the_chosen_years_only(spark):
    report = spark.createDataFrame(
        [("ALL", 9, 0.5, 0.4), ("2024", 6, 0.25, 0.5), ("2025", 3, 0.75, None)], "year string, row_count long, arrest_rate double, domestic_rate double"
    )
    years = ["2024", "2025"]
    assert sorted(_rows(views.record_counts(report, years))) == [("2024", 6), ("2025", 3)]
    assert _rows(views.outcome_rate(report, ["2025"])) == [("2025", 0.75)]
    assert dict(_rows(views.flag_rate(report, years))) == {"2024": 0.5, "2025": None}


def test_category_views_sum_average_and_order(spark):
    trend = spark.createDataFrame(
        [(2023, "THEFT", 5, 50.0), (2024, "THEFT", 1, 10.0), (2024, "ARSON", 6, 60.0), (2025, "FRAUD", 2, 20.0)],
        "year int, primary_type string, crime_count long, crime_share_pct double",
    )
    assert _rows(views.top_categories(trend)) == [("ARSON", 6), ("THEFT", 6), ("FRAUD", 2)]
    assert _rows(views.top_categories(trend, lo=2024, hi=2024)) == [("ARSON", 6), ("THEFT", 1)]
    assert _rows(views.category_trend(trend, ["THEFT", "FRAUD"])) == [(2023, 5), (2024, 1), (2025, 2)]
    assert _rows(views.category_share(trend)) == [("ARSON", 60.0), ("THEFT", 30.0), ("FRAUD", 20.0)]


def test_model_views_average_over_runs(spark):
    logged = spark.createDataFrame(
        [("gbt", 0.9, 0.5, 0.25), ("gbt", 0.7, 0.7, 0.75), ("a", 0.8, 1.0, 1.0), ("none", None, None, None)],
        "model_name string, auc double, weighted_precision double, weighted_recall double",
    )
    means = _rows(views.per_model_mean(logged, "auc", "mean"))
    assert [m for m, _ in means][2] == "none" and dict(means) == {"a": 0.8, "gbt": pytest.approx(0.8), "none": None}
    assert {r[0]: r[1:] for r in _rows(views.precision_recall(logged))}["gbt"] == (pytest.approx(0.6), 0.5)


def test_scaling_views_keep_test_types_apart(spark):
    runs = spark.createDataFrame(
        [("strong_scaling", 1, 8.0, 1.0, 8.0), ("strong_scaling", 2, 4.0, 1.0, 8.0), ("strong_scaling", 2, 6.0, 0.5, 12.0), ("weak_scaling", 2, 3.0, None, 6.0)],
        "test_type string, workers int, runtime_sec double, efficiency double, cost_index double",
    )
    assert _rows(views.runtime_by_workers(runs, "strong_scaling")) == [(1, 8.0), (2, 5.0)]
    assert _rows(views.runtime_by_workers(runs, "weak_scaling")) == [(2, 3.0)]
    assert _rows(views.strong_efficiency(runs)) == [(1, 1.0), (2, 1.5)]
    assert _rows(views.cost_growth(runs)) == [("strong_scaling", 1, 8.0), ("strong_scaling", 2, 20.0), ("weak_scaling", 2, 6.0)]


def test_change_skips_gaps_unless_strict(spark):
    stats = spark.createDataFrame([(2020, "A", 10), (2021, "A", 15), (2023, "A", 30), (2023, "B", 1)], "year int, primary_type string, crime_count long")
    loose = {(r.year, r.primary_type): r.yoy_change_pct for r in trends.period_over_period(stats).collect()}
    strict = {(r.year, r.primary_type): r.yoy_change_pct for r in trends.period_over_period(stats, strict=True).collect()}
    assert loose == {(2020, "A"): None, (2021, "A"): 50.0, (2023, "A"): 100.0, (2023, "B"): None}
    assert strict == {**loose, (2023, "A"): None}


def test_expected_gain_of_a_known_confusion(spark):
    # Four positives of which three are found, six negatives of which two are taken for positives.
    labels = [(1.0, 1.0)] * 3 + [(1.0, 0.0)] + [(0.0, 1.0)] * 2 + [(0.0, 0.0)] * 4
    rows = [(1, "a", "test", y, p, p) for y, p in labels] + [(1, "a", "val", 1.0, 0.0, 0.0)]
    scored = spark.createDataFrame(rows, "run_id long, model_name string, split string, label double, probability double, prediction double")
    found = metrics.expected_gain(scored).first()
    assert (found.test_positive_rows, found.positive_gain, found.expected_gain) == (4, pytest.approx(3.0), pytest.approx(4 * 0.7))


def test_plain_counts_and_bounds(spark):
    early, late = dt.datetime(2024, 5, 1), dt.datetime(2025, 1, 2)
    rows = spark.createDataFrame(
        [(early, 2024, "A", 1.0), (late, 2025, "A", 0.0), (late, 2025, "", 1.0), (None, 2025, None, None)],
        "date_ts timestamp, year int, primary_type string, arrest_label double",
    )
    assert _rows(splits.time_bounds(rows)) == [(early, late)] and _rows(splits.time_bounds(rows.limit(0))) == [(None, None)]
    assert _rows(splits.distinct_counts(rows)) == [(4, 3, 3)] and _rows(splits.distinct_counts(rows.limit(0))) == [(0, 0, 0)]
    assert {r[:2]: r[2] for r in _rows(profile.count_by(rows, "year", "primary_type"))} == {(2024, "A"): 1, (2025, "A"): 1, (2025, ""): 1, (2025, None): 1}
