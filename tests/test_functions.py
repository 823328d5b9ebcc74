"""Column expressions on small rows built here, including odd values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from blotter.functions import (
    night_flag,
    parse_timestamp,
    pct_change,
    redact_paths,
    truthy_flag,
    uniform,
    weekend_flag,
)


def test_parse_timestamp_accepts_exactly_the_four_layouts(spark):
    rows = [
        ("2024-01-02T14:34:00.000", dt.datetime(2024, 1, 2, 14, 34)),
        ("2024-01-02T14:34:05", dt.datetime(2024, 1, 2, 14, 34, 5)),
        ("2024-01-02 14:34:00", dt.datetime(2024, 1, 2, 14, 34)),
        ("01/02/2024 12:05:00 AM", dt.datetime(2024, 1, 2, 0, 5)),
        ("01/02/2024 12:05:00 PM", dt.datetime(2024, 1, 2, 12, 5)),
        ("2024-02-30T10:00:00", None),  # impossible date
        ("2024-01-02T14:34:00.5", None),  # fraction of the wrong width
        (" 2024-01-02T14:34:00", None),  # padded
        ("1/2/2024 12:05:00 AM", None),  # unpadded US date
        ("not-a-date", None),
        ("", None),
        ("  ", None),
        (None, None),
    ]
    df = spark.createDataFrame(rows, "d string, want timestamp")
    got = df.select("want", parse_timestamp("d").alias("got")).collect()
    for r in got:
        assert r["got"] == r["want"]


def test_truthy_flag_counts_only_exact_true_ignoring_case(spark):
    texts = ["true", "True", "TRUE", " true", "true ", "Y", "1", "false", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(truthy_flag("t", "double")).collect()]
    assert got == [1.0, 1.0, 1.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0]
    booleans = spark.createDataFrame([(True,), (False,), (None,)], "b boolean")
    assert [r[0] for r in booleans.select(truthy_flag("b")).collect()] == [1, 0, 0]


def test_night_and_weekend_boundaries(spark):
    hours = spark.createDataFrame([(h,) for h in [5, 6, 19, 20, None]], "h int")
    assert [r[0] for r in hours.select(night_flag("h")).collect()] == [1, 0, 0, 1, 0]
    # 2024-01-05 is a Friday.
    days = [dt.datetime(2024, 1, 5 + i, 12) for i in range(4)] + [None]
    df = spark.createDataFrame([(d,) for d in days], "ts timestamp")
    assert [r[0] for r in df.select(weekend_flag("ts")).collect()] == [0, 1, 1, 0, 0]


def test_pct_change_is_null_without_a_usable_previous_value(spark):
    df = spark.createDataFrame([(110, 100), (5983, 55025), (5, 0), (5, None)], "c long, p long")
    got = [r[0] for r in df.select(pct_change("c", "p")).collect()]
    assert abs(got[0] - 10.0) < 1e-12
    assert abs(got[1] - (-89.126761)) < 1e-6
    assert got[2] is None and got[3] is None


def test_redact_paths(spark):
    rows = [
        (None, ""),
        ("saved to /srv/incident-job/data/x", "saved to <project>/data/x"),
        ("see /Users/x/y now", "see <path> now"),
        ("at C:\\dir\\file.csv done", "at <path> done"),
        ("at d:\\\\share\\x", "at <path>"),
        ("plain text", "plain text"),
    ]
    df = spark.createDataFrame(rows, "t string, want string")
    for r in df.select("want", redact_paths("t", "/srv/incident-job").alias("got")).collect():
        assert r["got"] == r["want"]


def test_uniform_depends_only_on_key_seed_and_salt(spark):
    df = spark.range(2000).withColumn("k", F.col("id").cast("string"))
    a = df.select("k", uniform("k", 42, "sample").alias("u"))
    b = df.repartition(7).select("k", uniform("k", 42, "sample").alias("u"))
    assert sorted(a.collect()) == sorted(b.collect())
    values = [r["u"] for r in a.collect()]
    assert all(0.0 <= v < 1.0 for v in values)
    assert abs(sum(values) / len(values) - 0.5) < 0.05
    other = [r[0] for r in df.select(uniform("k", 42, "split")).collect()]
    assert values != other
