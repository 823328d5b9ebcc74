"""Cleaning, deduplication and rejects on rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from blotter import schema
from blotter.operators.cleaning import clean_incidents, incident_rejects, latest_versions
from blotter.sources import normalize_columns, require_columns

T0 = dt.datetime(2024, 3, 1, 12)


def _raw(spark, rows):
    """Raw feed rows: (id, date, primary_type, arrest, domestic, district, beat, updated_on)."""
    cols = ["id", "date", "primary_type", "arrest", "domestic", "district", "beat", "updated_on"]
    df = spark.createDataFrame(
        rows,
        "id long, date string, primary_type string, arrest string, domestic string, district string, "
        "beat string, updated_on timestamp",
    )
    other = [F.lit(None).cast(f.dataType).alias(f.name) for f in schema.INCIDENTS.fields if f.name not in cols]
    return df.select(*cols, *other).select(*[f.name for f in schema.INCIDENTS.fields])


# Made up for these tests.
ROWS = [
    # id 1: two versions; the newer one wins.
    (1, "2025-09-30T06:01:00", "ARSON", "false", "false", "019", "1924", T0),
    (1, "2025-09-30T06:01:00", "STALKING", "true", "false", "019", "1924", T0 + dt.timedelta(days=1)),
    # id 2: exact copies.
    (2, "2025-10-05 17:20:30", "GAMBLING", "True", "true", "002", "0225", T0),
    (2, "2025-10-05 17:20:30", "GAMBLING", "True", "true", "002", "0225", T0),
    (2, "2025-10-05 17:20:30", "GAMBLING", "True", "true", "002", "0225", T0),
    # id 3: the newest version has no district, so the older complete one is kept.
    (3, "11/12/2025 12:40:00 PM", "BURGLARY", "Y", None, "024", "2411", T0),
    (3, "11/12/2025 12:40:00 PM", "BURGLARY", "true", "false", None, "2411", T0 + dt.timedelta(days=2)),
    # id 4: a newline after the time, so no accepted layout.
    (4, "2025-09-30T06:01:00\n", "ARSON", "true", "false", "019", "1924", T0),
    # id 5: blank district text is present, not missing; trailing space kept.
    (5, "2025-12-24T00:00:00.000", "ARSON ", " true", "true", "", "1033", T0),
    # id 6: missing beat.
    (6, "2025-12-31T10:10:10", "GAMBLING", "true", "false", "010", None, T0),
]


def test_normalize_columns_trims_lowercases_and_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "` ID ` int, `Primary Type` int")
    assert normalize_columns(df).columns == ["id", "primary type"]
    clash = spark.createDataFrame([(1, 2)], "`Id` int, `id ` int")
    with pytest.raises(ValueError, match="collide"):
        normalize_columns(clash)


def test_require_columns_lists_every_missing_column(spark):
    df = spark.createDataFrame([(1, "x")], "id int, date string")
    with pytest.raises(ValueError) as err:
        require_columns(df)
    for name in ["primary_type", "arrest", "domestic", "district", "beat"]:
        assert name in str(err.value)


def test_clean_incidents_keeps_latest_complete_version(spark):
    clean = {r["id"]: r for r in clean_incidents(_raw(spark, ROWS)).collect()}
    assert sorted(clean) == ["1", "2", "3", "5"]
    assert clean["1"]["primary_type"] == "STALKING"
    assert clean["2"]["arrest_label"] == 1.0 and clean["2"]["domestic_int"] == 1 and clean["2"]["hour"] == 17
    assert clean["3"]["district"] == "024" and clean["3"]["arrest_label"] == 0.0 and clean["3"]["hour"] == 12
    assert clean["5"]["primary_type"] == "ARSON " and clean["5"]["district"] == ""
    assert clean["5"]["arrest_label"] == 0.0


def test_cleaning_is_idempotent(spark):
    once = clean_incidents(_raw(spark, ROWS))
    cols = ["id", "date", "primary_type", "arrest", "domestic", "district", "beat", "updated_on"]
    rows = [tuple(int(r["id"]) if c == "id" else r[c] for c in cols) for r in once.collect()]
    again = clean_incidents(_raw(spark, rows))
    assert sorted(once.collect()) == sorted(again.collect())


def test_rejects_account_for_every_dropped_row(spark):
    raw = _raw(spark, ROWS)
    rejects = incident_rejects(raw).collect()
    reasons = sorted((r["id"], r["reason"]) for r in rejects)
    assert reasons == [
        (1, "superseded"),
        (2, "duplicate"),
        (2, "duplicate"),
        (3, "missing_field"),
        (4, "bad_date"),
        (6, "missing_field"),
    ]
    assert len(rejects) + clean_incidents(raw).count() == raw.count()


def test_rejects_law_holds_on_odd_tables(spark, odd):
    from blotter.plans.inputs import raw_incidents

    raw = raw_incidents(spark, odd)
    assert incident_rejects(raw).count() + clean_incidents(raw).count() == raw.count()


def test_latest_versions_is_idempotent_and_partition_independent(spark):
    raw = _raw(spark, ROWS)
    once = latest_versions(raw)
    assert sorted(latest_versions(once).collect()) == sorted(once.collect())
    assert sorted(latest_versions(raw.repartition(5)).collect()) == sorted(once.collect())


def test_copies_of_a_hot_id_are_reduced_before_the_shuffle(spark):
    from blotter.operators.cleaning import latest_versions

    df = spark.range(0, 20000, 1, 4).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") + 10).alias("id"), (F.col("id") % 100).alias("updated_on")
    )
    latest = latest_versions(df)
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert plan.index("WindowGroupLimit") < plan.index("Exchange") < plan.rindex("WindowGroupLimit")
    assert latest.where("id = 7").collect() == [(7, 99)]
