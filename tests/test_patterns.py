"""Patterns over places, weeks and time of reporting, on incidents made up for each test."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from blotter.operators import history, patterns, thresholds


def test_blocks_with_equal_days_share_a_rank(spark):
    rows = [("A", 1), ("A", 2), ("A", 2), ("B", 3), ("B", 4), ("C", 5), ("C", 5), ("C", 5)]
    df = spark.createDataFrame([(2025, b, datetime(2025, 3, d, 9)) for b, d in rows], "year int, block string, date_ts timestamp")
    got = {r["block"]: (r["incident_days"], r["incident_count"], r["rank"]) for r in patterns.repeat_blocks(df).collect()}
    assert got == {"A": (2, 3, 1), "B": (2, 2, 1), "C": (1, 3, 3)}


def test_weeks_without_incidents_count_as_none_in_the_baseline(spark):
    first = datetime(2025, 1, 6, 12)
    rows = [(first, "001", "ARSON")] * 4 + [(first + timedelta(weeks=w), "001", "ARSON") for w in (8, 8, 8, 20)]
    df = spark.createDataFrame(rows, "date_ts timestamp, district string, primary_type string")
    got = {r["week"]: r for r in patterns.weekly_spikes(df).collect()}
    assert got[date(2025, 1, 6)]["baseline_mean"] is None and got[date(2025, 1, 6)]["z_score"] is None
    spike = got[date(2025, 3, 3)]
    assert (spike["incident_count"], spike["baseline_mean"]) == (3, 0.5)
    assert spike["baseline_std"] == pytest.approx(1.75**0.5) and spike["z_score"] == pytest.approx(2.5 / 1.75**0.5)
    quiet = got[date(2025, 5, 26)]
    assert (quiet["baseline_mean"], quiet["baseline_std"], quiet["z_score"]) == (0.0, 0.0, None)


def test_history_closes_at_a_delete_and_prefers_corrections(spark):
    day = [datetime(2025, 1, d) for d in range(1, 6)]
    values = "date string, primary_type string, arrest string, domestic string, district string, beat string"
    feed = spark.createDataFrame(
        [(1, day[1], "x", "THEFT", "true", None, "001", "0111")] * 2 + [(1, day[0], None, "THEFT", None, None, None, None)],
        f"id long, updated_on timestamp, {values}",
    )
    updates = spark.createDataFrame(
        [(1, day[1], "upsert", "x", "ARSON", None, None, None, None), (1, day[2], "delete", *[None] * 6), (1, day[4], "upsert", "y", *[None] * 5)],
        f"id long, updated_on timestamp, op string, {values}",
    )
    got = [tuple(r)[1:5] for r in history.incident_history(feed, updates).orderBy("valid_from").collect()]
    assert got == [(day[0], day[1], None, "THEFT"), (day[1], day[2], "x", "ARSON"), (day[4], None, "y", None)]


def test_a_later_version_moves_an_incident_to_another_month(spark):
    rows = [
        (1, datetime(2025, 1, 10), datetime(2025, 1, 11), datetime(2025, 1, 5), 0.0),
        (1, datetime(2025, 3, 10), datetime(2025, 3, 11), datetime(2025, 2, 5), 1.0),
        (2, datetime(2025, 3, 1), datetime(2025, 3, 2), datetime(2025, 2, 7), 0.0),
    ]
    df = spark.createDataFrame(rows, "id long, updated_on timestamp, ingested_at timestamp, date_ts timestamp, arrest_label double")
    got = {tuple(r) for r in history.reporting_maturity(df, df).collect()}
    assert got == {(date(2025, 2, 1), date(2025, 1, 1), 1, 0.0, None), (date(2025, 4, 1), date(2025, 2, 1), 2, 0.5, 100.0)}


def test_thresholds_come_from_validation_rows(spark):
    rows = [(1, "a", "val", 1.0, 0.4), (1, "a", "val", 1.0, 0.3), (1, "a", "val", 0.0, 0.2), (1, "a", "test", 1.0, 0.35), (1, "a", "test", 0.0, 0.9)]
    rows += [(1, "no positives", "val", 0.0, 0.7), (1, "no positives", "test", 1.0, 0.7), (1, "no test", "val", 1.0, 0.1)]
    df = spark.createDataFrame(rows, "run_id long, model_name string, split string, label double, probability double")
    got = {r["model_name"]: tuple(r)[2:] for r in thresholds.choose_thresholds(df).collect()}
    assert got["a"] == pytest.approx((0.3, 1.0, 2 / 3, 0.5, 1.0, 0.0))
    assert got["no positives"] == (None, None, None, None, None, 1.0)
    assert got["no test"] == (0.1, 1.0, None, None, None, None)
