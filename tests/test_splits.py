"""Samples and splits: boundaries, fallbacks, disjointness and partition independence."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from blotter.operators import splits

T0 = dt.datetime(2024, 1, 1)


def _timed(spark, offsets_hours, labels=None):
    rows = [
        (str(i), T0 + dt.timedelta(hours=h), float((labels or [0] * len(offsets_hours))[i]), "THEFT")
        for i, h in enumerate(offsets_hours)
    ]
    return spark.createDataFrame(rows, "id string, date_ts timestamp, arrest_label double, primary_type string")


def test_temporal_split_cuts_on_time_span_and_rows_on_a_cut_go_earlier(spark):
    # Span 0..100 hours: cut1 at hour 70, cut2 at hour 85.
    hours = [0, 10, 20, 30, 40, 50, 60, 70, 71, 80, 85, 86, 100]
    got = {r["id"]: r["split"] for r in splits.temporal_split(_timed(spark, hours)).collect()}
    by_hour = {h: got[str(i)] for i, h in enumerate(hours)}
    assert by_hour[70] == "train" and by_hour[71] == "val"
    assert by_hour[85] == "val" and by_hour[86] == "test" and by_hour[100] == "test"


def test_temporal_split_falls_back_to_random_split(spark):
    # Four training rows only.
    few = _timed(spark, [0, 1, 2, 3, 80, 81, 90, 100])
    rnd = {r["id"]: r["split"] for r in splits.random_split(few).collect()}
    assert {r["id"]: r["split"] for r in splits.temporal_split(few).collect()} == rnd
    # Five training rows: the time split stands.
    enough = _timed(spark, [0, 1, 2, 3, 4, 80, 81, 90, 100])
    assert [r["split"] for r in splits.temporal_split(enough).orderBy(F.col("id").cast("int")).collect()][:5] == [
        "train"
    ] * 5
    same = _timed(spark, [5] * 10)
    assert {r["id"]: r["split"] for r in splits.temporal_split(same).collect()} == {
        r["id"]: r["split"] for r in splits.random_split(same).collect()
    }


def test_random_split_is_complete_disjoint_and_partition_independent(spark):
    df = spark.range(20000).select(F.col("id").cast("string").alias("id"))
    a = splits.random_split(df)
    b = splits.random_split(df.repartition(13))
    assert sorted(a.collect()) == sorted(b.collect())
    counts = {r["split"]: r["count"] for r in a.groupBy("split").count().collect()}
    assert sum(counts.values()) == 20000
    for name, p in [("train", 0.70), ("val", 0.15), ("test", 0.15)]:
        assert abs(counts[name] - 20000 * p) <= 5 * (20000 * p * (1 - p)) ** 0.5


def test_sample_floor_boundary(spark):
    df = spark.range(5000).select(F.col("id").cast("string").alias("id"))
    drawn = df.filter(splits.uniform("id", 42, splits.SAMPLE_SALT) < 0.05).count()
    assert splits.sample_with_floor(df, floor=drawn).count() == drawn
    assert splits.sample_with_floor(df, floor=drawn + 1).count() == 5000


def test_sample_and_split_draws_are_independent(spark):
    df = spark.range(40000).select(F.col("id").cast("string").alias("id"))
    sample = splits.random_split(splits.sample_with_floor(df))
    counts = {r["split"]: r["count"] for r in sample.groupBy("split").count().collect()}
    assert set(counts) == {"train", "val", "test"}


def test_split_profile_has_three_rows_even_when_empty(spark):
    empty = spark.createDataFrame([], "split string, arrest_label double")
    rows = {r["split"]: r for r in splits.split_profile(empty).collect()}
    assert sorted(rows) == ["test", "train", "val"]
    assert all(r["rows"] == 0 and r["positive_rate"] == 0.0 for r in rows.values())


def test_trainability_guard_boundary_at_200_rows(spark):
    def guard(n):
        df = _timed(spark, list(range(n)), [i % 2 for i in range(n)])
        df = df.withColumn("primary_type", F.when(F.col("id").cast("int") % 3 == 0, "A").otherwise("B"))
        return {r["model_status"] for r in splits.trainability_guard(df).collect()}

    assert guard(199) == {"not_trained_tiny_data"}
    assert guard(200) == {"trainable"}
    one_class = _timed(spark, list(range(300)))
    assert {r["model_status"] for r in splits.trainability_guard(one_class).collect()} == {"not_trained_tiny_data"}


def test_time_range_is_half_open(spark):
    df = _timed(spark, [0, 24, 48])
    lo, hi = "2024-01-01 00:00:00", "2024-01-02 00:00:00"
    assert [r["id"] for r in splits.time_range_filter(df, lo, hi).collect()] == ["1"]
    assert splits.time_range_filter(df, None, None).count() == 3


def test_weak_scaling_sample_meets_its_error_bounds(spark, small):
    from blotter.plans.inputs import clean
    from blotter.plans.reports import sampled_arrest_rate_by_year

    full = {r["year"]: r for r in clean(spark, small).groupBy("year").agg(
        F.count(F.lit(1)).alias("n"), F.avg("arrest_label").alias("p")).collect()}
    first = {r["year"]: r for r in sampled_arrest_rate_by_year(spark, small).collect()}
    again = {r["year"]: r for r in sampled_arrest_rate_by_year(spark, small).collect()}
    assert first == again
    f = 0.25
    for year, r in first.items():
        n, p = full[year]["n"], full[year]["p"]
        assert abs(r["sampled_rows"] - f * n) <= 5 * (f * (1 - f) * n) ** 0.5
        assert abs(r["avg_arrest_label"] - p) <= 5 * (p * (1 - p) / r["sampled_rows"]) ** 0.5 + 0.001
