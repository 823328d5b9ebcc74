"""Hand-checkable example incidents, a CSV landing with messy headers, and plan shapes."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from blotter import schema
from blotter.operators import quality, splits, trends
from blotter.operators.cleaning import clean_incidents
from blotter.operators.enrich import enrich_category
from blotter.plans.storage import ingest_clean_store
from blotter.sources import conform, read_stored_incidents

# Incidents made up for these tests, every column as text (id, date, category, arrest, domestic, district, beat).
EXAMPLE = [
    ("52", "2025-06-02T09:05:00", "BURGLARY", "false", "false", "008", "0834"),  # Monday morning
    ("61", "2025-06-07T22:30:00", "STALKING", "true", "true", "015", "1512"),  # Saturday night
    ("67", "2025-06-08T02:10:00", "BURGLARY", "true", "false", "008", "0811"),  # Sunday night
    ("70", "2025-07-01T13:00:00", "ARSON", "false", "false", "022", "2233"),  # Tuesday
    ("88", "2025-07-04T16:45:00", "BURGLARY", "false", "false", "003", "0322"),  # Friday
]
FAMILIES = [("BURGLARY", "Property"), ("STALKING", "Violent")]


@pytest.fixture()
def example(spark):
    text = spark.createDataFrame(EXAMPLE, ", ".join(f"{c} string" for c in schema.REQUIRED_INCIDENT_COLUMNS))
    return conform(text, schema.INCIDENTS).withColumn("updated_on", F.lit("2025-08-01").cast("timestamp"))


def test_example_incidents_through_the_reports(spark, example):
    clean = clean_incidents(example)
    assert clean.count() == 5
    q = {r["period"]: r for r in quality.quality_report(clean).collect()}
    assert q["ALL"]["arrest_rate"] == pytest.approx(2 / 5) and q["ALL"]["domestic_rate"] == pytest.approx(1 / 5)
    flags = trends.time_of_week_rates(clean).collect()
    assert {(r["is_night"], r["is_weekend"]): r["incident_count"] for r in flags} == {(0, 0): 3, (1, 1): 2}
    families = spark.createDataFrame(FAMILIES, "primary_type string, crime_family string")
    report = trends.trend_report(clean, families).collect()
    top = report[0]
    assert (top["primary_type"], top["rank_in_year"]) == ("BURGLARY", 1)
    assert top["crime_share_pct"] == pytest.approx(60)
    assert all(r["yoy_change_pct"] is None for r in report)
    # Time cuts leave one row each, too few for validation and test: the random split is used.
    by_time = splits.temporal_split(clean)
    assert {r["id"]: r["split"] for r in by_time.collect()} == {
        r["id"]: r["split"] for r in splits.random_split(clean).collect()
    }


def test_unmatched_and_variant_categories_get_the_default_family(spark):
    rows = [("1", "BURGLARY"), ("2", "Burglary"), ("3", "BURGLARY "), ("4", "ARSON")]
    df = spark.createDataFrame(rows, "id string, primary_type string")
    families = spark.createDataFrame(FAMILIES + FAMILIES[:1], "primary_type string, crime_family string")
    got = dict((r["id"], r["crime_family"]) for r in enrich_category(df, families).collect())
    assert got == {"1": "Property", "2": "Other", "3": "Other", "4": "Other"}


def test_csv_landing_with_padded_upper_case_headers(spark, scratch):
    landing = os.path.join(scratch, "landing.csv")
    header = " ID ,Date,PRIMARY_TYPE,Arrest,Domestic,District,Beat,Updated_On\n"
    lines = [",".join(r) + ",2025-08-01 00:00:00\n" for r in EXAMPLE]
    lines.append(lines[0])  # re-delivered row
    with open(landing, "w") as fh:
        fh.write(header + "".join(lines))
    store = os.path.join(scratch, "store")
    out = ingest_clean_store(spark, [os.path.join(scratch, "missing.csv"), landing], store, fmt="csv",
                             audit_table=os.path.join(scratch, "audit"))
    assert out.count() == 5
    back = read_stored_incidents(spark, store)
    assert sorted(r["district"] for r in back.collect()) == ["003", "008", "008", "015", "022"]
    audit = spark.read.schema(schema.RUN_AUDIT).parquet(os.path.join(scratch, "audit")).collect()
    assert {(r["step"], r["source"].endswith("landing.csv") or r["step"] != "ingestion") for r in audit} == {
        ("ingestion", True), ("storage", True)
    }


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm_and_broadcast_the_dimension(spark, tiny):
    from blotter.plans.inputs import clean, crime_families

    incidents = clean(spark, tiny)
    report = trends.trend_report(incidents, crime_families(spark, tiny))
    plan = _plan(report)
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    dedupe = _plan(incidents)
    assert dedupe.index("WindowGroupLimit") < dedupe.index("Exchange")  # one row per id and task is shuffled


def test_overall_quality_has_one_row_on_empty_input(spark, example):
    empty = clean_incidents(example.filter("false"))
    rows = quality.quality_report(empty).collect()
    assert [(r["period"], r["row_count"], r["distinct_ids"], r["min_date"]) for r in rows] == [("ALL", 0, 0, None)]


def test_guard_needs_two_categories(spark, example):
    one_category = clean_incidents(example).withColumn("primary_type", F.lit("BURGLARY"))
    many = one_category.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(40))))
    status = {r["model_status"] for r in splits.trainability_guard(many).collect()}
    assert status == {"not_trained_tiny_data"}


def test_bootstrap_needs_fifty_rows(spark):
    from blotter.operators.metrics import bootstrap_accuracy_ci

    rows = [(1, "m50", i, 1.0, float(i % 4 != 0)) for i in range(50)] + [
        (1, "m49", i, 1.0, float(i % 4 != 0)) for i in range(49)
    ]
    df = spark.createDataFrame(rows, "run_id long, model_name string, incident_id long, label double, prediction double")
    got = {r["model_name"]: r for r in bootstrap_accuracy_ci(df).collect()}
    assert got["m49"]["ci_low"] is None and got["m50"]["ci_low"] is not None


def test_command_line_lists_and_runs_jobs(spark, tiny, scratch):
    from blotter.__main__ import jobs, main

    names = jobs()
    assert {"trend_report", "model_report", "stream_clean_incidents", "full_incident_run"} <= set(names)
    assert "run_incident_job" not in names
    out = os.path.join(scratch, "out")
    assert main(["job", "time_bounds", "--tables", tiny, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 1


def test_fallback_rows_only_on_request(spark, scratch):
    missing = [os.path.join(scratch, "nowhere")]
    with pytest.raises(FileNotFoundError):
        ingest_clean_store(spark, missing, os.path.join(scratch, "s1"), audit_table=os.path.join(scratch, "a1"))
    text = spark.createDataFrame(EXAMPLE, ", ".join(f"{c} string" for c in schema.REQUIRED_INCIDENT_COLUMNS))
    rows = text.withColumn("updated_on", F.lit("2025-08-01").cast("timestamp"))
    audit = os.path.join(scratch, "a2")
    out = ingest_clean_store(spark, missing, os.path.join(scratch, "s2"), audit_table=audit, fallback=rows)
    assert out.count() == 5
    log = {r["step"]: r for r in spark.read.schema(schema.RUN_AUDIT).parquet(audit).collect()}
    assert log["ingestion"]["status"] == "fallback" and "PATH_NOT_FOUND" in log["ingestion"]["details"]
    assert scratch not in log["ingestion"]["details"]
    assert log["storage"]["status"] == "success"
