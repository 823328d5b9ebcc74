"""Property checks over generated incident rows (hypothesis)."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from blotter import schema
from blotter.operators import splits, trends
from blotter.operators.cleaning import clean_incidents
from blotter.sources import conform

CATEGORIES = ["THEFT", "BATTERY", "theft", "THEFT ", None]
DATES = ["2024-01-05T10:00:00", "2025-06-01 23:30:00", "01/02/2026 12:05:00 AM", "bad", None,
         "2024-12-31T23:59:59.999"]

incident = st.tuples(
    st.integers(1, 40),
    st.sampled_from(DATES),
    st.sampled_from(CATEGORIES),
    st.sampled_from(["true", "True", "false", "Y", None]),
    st.sampled_from(["001", "1", None]),
    st.integers(0, 3),
)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frame(spark, rows):
    data = [(str(i), d, c, a, "false", dist, "0111", dt.datetime(2025, 1, 1) + dt.timedelta(days=v))
            for i, d, c, a, dist, v in rows]
    cols = ", ".join(f"{c} string" for c in schema.REQUIRED_INCIDENT_COLUMNS) + ", updated_on timestamp"
    return conform(spark.createDataFrame(data, cols), schema.INCIDENTS)


@SETTINGS
@given(st.lists(incident, min_size=1, max_size=60))
def test_cleaning_gives_one_row_per_id_and_is_idempotent(spark, rows):
    clean = clean_incidents(_frame(spark, rows))
    ids = [r["id"] for r in clean.collect()]
    assert len(ids) == len(set(ids))
    again = clean_incidents(conform(clean, schema.INCIDENTS))
    assert sorted(again.collect()) == sorted(clean.collect())


@SETTINGS
@given(st.lists(incident, min_size=1, max_size=60), st.integers(1, 6))
def test_shares_sum_to_100_and_ranks_are_consecutive(spark, rows, parts):
    clean = clean_incidents(_frame(spark, rows).repartition(parts))
    stats = trends.grouped_rates(clean, ["year", "primary_type"], rates={})
    out = trends.rank_in_period(trends.share_of_period(stats)).collect()
    by_year: dict = {}
    for r in out:
        by_year.setdefault(r["year"], []).append(r)
    for year_rows in by_year.values():
        assert abs(sum(r["crime_share_pct"] for r in year_rows) - 100.0) < 1e-9
        assert sorted(r["rank_in_year"] for r in year_rows) == list(range(1, len(year_rows) + 1))


@SETTINGS
@given(st.lists(incident, min_size=1, max_size=60))
def test_splits_are_complete_and_disjoint(spark, rows):
    clean = clean_incidents(_frame(spark, rows))
    split = splits.temporal_split(clean)
    assert split.count() == clean.count()
    assert {r["split"] for r in split.collect()} <= {"train", "val", "test"}
    profile = {r["split"]: r["rows"] for r in splits.split_profile(split).collect()}
    assert sum(profile.values()) == clean.count()
