"""The scheduled run and the approximate quality report."""

from __future__ import annotations

import os

from blotter.operators.quality import approx_quality_by_period, quality_by_period
from blotter.plans.incident_run import read_run, run_incident_job
from blotter.plans.inputs import parsed_incidents


def test_approximate_distinct_ids_are_within_five_percent(spark, small):
    parsed = parsed_incidents(spark, small)
    exact = {r["period"]: r for r in quality_by_period(parsed).collect()}
    approx = {r["period"]: r for r in approx_quality_by_period(parsed).collect()}
    assert set(exact) == set(approx)
    for period, r in approx.items():
        e = exact[period]
        assert abs(r["approx_distinct_ids"] - e["distinct_ids"]) <= 0.05 * e["distinct_ids"]
        assert r["approx_duplicate_id_count"] >= 0
        assert (r["row_count"], r["null_date_count"], r["min_date"]) == (e["row_count"], e["null_date_count"], e["min_date"])


def test_scheduled_run_logs_every_stage(spark, tiny, scratch):
    audit = os.path.join(scratch, "audit")
    run_id = run_incident_job(spark, tiny, output_root=os.path.join(scratch, "run"), audit_table=audit, tune=False)
    rows = read_run(spark, audit, run_id).collect()
    steps = [r["step"] for r in rows]
    assert steps == ["ingestion", "storage", "quarantine", "snapshot", "reports", "ml_scaling", "audit"]
    assert all(r["status"] == "success" for r in rows)
    for report in ("quality", "trend", "models", "scaling"):
        assert any(f.endswith(".csv") for f in os.listdir(os.path.join(scratch, "run", "reports", report)))
