"""Run cost, scaling efficiency and audit redaction on rows built here."""

from __future__ import annotations

import pytest

from blotter.operators.audit import run_audit
from blotter.operators.scaling import scaling_report
from blotter.plans.runs import append_new_audit_rows, read_stage_audit


def test_scaling_golden_values_and_missing_base(spark):
    rows = [
        (1, "count_by_year_category", "strong_scaling", 1, 1.0, 0.26951313, "success", None, "shuffle"),
        (1, "count_by_year_category", "strong_scaling", 2, 1.0, 0.20278716, "success", None, "shuffle"),
        (1, "count_by_year_category", "strong_scaling", 2, 1.0, 0.20278716, "success", None, "shuffle"),
        (1, "count_by_year_category", "weak_scaling", 2, 0.5, 0.1, "success", None, "io"),
        (2, "count_by_year_category", "strong_scaling", 4, 1.0, 0.3, "success", None, "io"),
        (3, "count_by_year_category", "strong_scaling", 1, 1.0, 0.0, "success", None, "io"),
        (3, "count_by_year_category", "strong_scaling", 2, 1.0, None, "failed", None, "io"),
    ]
    df = spark.createDataFrame(
        rows,
        "run_id long, job string, test_type string, workers int, data_fraction double, runtime_sec double, "
        "status string, started_at timestamp, bottleneck_hint string",
    )
    got = {(r["run_id"], r["test_type"], r["workers"]): r for r in scaling_report(df).collect()}
    assert len(got) == 6
    two = got[(1, "strong_scaling", 2)]
    assert two["cost_index"] == pytest.approx(0.405574, abs=1e-6)
    assert two["speedup"] == pytest.approx(1.329044, abs=1e-6)
    assert two["efficiency"] == pytest.approx(0.664522, abs=1e-6)
    assert got[(1, "strong_scaling", 1)]["speedup"] == 1.0
    assert got[(1, "weak_scaling", 2)]["speedup"] is None
    assert got[(2, "strong_scaling", 4)]["speedup"] is None
    assert got[(3, "strong_scaling", 1)]["speedup"] is None and got[(3, "strong_scaling", 1)]["throughput_proxy"] is None
    assert got[(3, "strong_scaling", 2)]["cost_index"] is None


def test_run_audit_cuts_by_status_then_redacts(spark):
    # Made-up log lines for the test.
    long_path = "/Users/someone/" + "x" * 900
    rows = [
        (1, "ingestion", "success", "csv", None, "2025-01-01 00:00:00.000001"),
        (1, "storage", "success", "lake", "a" * 400, "2025-01-01 00:00:01.000001"),
        (1, "run", "failed", "lake", "b" * 900, "2025-01-01 00:00:02.000001"),
        (1, "run", "failed", "lake", "b" * 900, "2025-01-01 00:00:02.000001"),
        (2, "reports", "success", "x", "wrote /srv/incident-job/out and C:\\tmp\\a.csv", "t"),
        (2, "audit", "failed", "x", long_path, "t"),
    ]
    log = spark.createDataFrame(rows, "run_id long, step string, status string, source string, details string, ts string")
    got = {(r["run_id"], r["step"]): r["details"] for r in run_audit(log, "/srv/incident-job").collect()}
    assert len(got) == 5
    assert got[(1, "ingestion")] == ""
    assert len(got[(1, "storage")]) == 300 and len(got[(1, "run")]) == 800
    assert got[(2, "reports")] == "wrote <project>/out and <path>"
    assert got[(2, "audit")] == "<path>"


def test_audit_rows_of_many_runs_share_files_and_join_earlier_folders_per_run(spark, scratch):
    # Made-up log lines for the test.
    log = spark.range(500).selectExpr("id AS run_id", "'storage' AS step", "'success' AS status", "'lake' AS source", "'' AS details", "'t' AS ts")
    table = f"{scratch}/audit"
    log.where("run_id < 3").write.partitionBy("run_id").parquet(table)
    append_new_audit_rows(spark, log, table)
    append_new_audit_rows(spark, log, table)
    found = read_stage_audit(spark, table, log.schema)
    assert sorted(found.collect()) == sorted(log.collect())
    assert found.select("_metadata.file_path").distinct().count() < 50
