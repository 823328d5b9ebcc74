"""Feature steps and classifiers: persistence, unseen values, quality on the sf0.01 tables."""

from __future__ import annotations

import datetime as dt
import os
import threading
from pyspark.sql import functions as F


def _clean_rows(spark, rows):
    """Clean rows: (id, primary_type, district, beat, hour, label)."""
    df = spark.createDataFrame(rows, "id string, primary_type string, district string, beat string, hour int, arrest_label double")
    return df.withColumns(
        {
            "date_ts": F.make_timestamp(F.lit(2024), F.lit(1), F.lit(5), F.col("hour"), F.lit(0), F.lit(0)),
            "month": F.lit(1),
            "domestic_int": F.lit(0),
        }
    )


def test_grid_search_chooses_one_setting_per_family(spark, tiny):
    from blotter.plans.modeling import tune_models_cross_validated

    rows = tune_models_cross_validated(spark, tiny).collect()
    assert len(rows) == 12
    for family in ("logistic_regression", "random_forest", "gbt"):
        mine = [r for r in rows if r["model_name"] == family]
        assert len(mine) == 4 and sum(r["chosen"] for r in mine) == 1
        best = max(r["avg_cv_auc"] for r in mine)
        chosen = next(r for r in mine if r["chosen"] == 1)
        assert chosen["avg_cv_auc"] == best
        assert all(0.0 <= r["avg_cv_auc"] <= 1.0 for r in mine)


def test_model_report_invariants(spark, tiny):
    from blotter.plans.inputs import clean
    from blotter.plans.modeling import REPORT_COLUMNS, build_model_report

    report, winner = build_model_report(spark, clean(spark, tiny), tune=False)
    rows = {r["model_name"]: r for r in report.collect()}
    assert report.columns == REPORT_COLUMNS
    assert set(rows) == {"logistic_regression", "random_forest", "gbt", "baseline_logistic"}
    assert rows[winner]["best_model"] == 1 and sum(r["best_model"] for r in rows.values()) == 1
    assert rows["baseline_logistic"]["val_auc"] is None and rows["baseline_logistic"]["framework"] == "baseline"
    sizes = {(r["train_rows"], r["val_rows"], r["test_rows"]) for r in rows.values()}
    assert len(sizes) == 1
    best = max(r["test_auc"] for r in rows.values() if r["test_auc"] is not None)
    for r in rows.values():
        if r["test_auc"] is not None:
            assert abs(r["auc_gap_vs_best"] - (best - r["test_auc"])) < 1e-12
