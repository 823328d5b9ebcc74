"""Dashboard sheets as Spark queries over the quality, trend, model and scaling reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import metrics, quality, scaling, trends, views
from blotter.plans.evaluation import (
    EXPECTED_GAIN_SQL,
    RANK_MODELS_SQL,
    WEIGHTED_METRICS_SQL,
    expected_gain,
    predictions,
    test_aucs,
)
from blotter.plans.inputs import clean, crime_families
from blotter.plans.reports import QUALITY_REPORT_SQL, TREND_REPORT_SQL
from blotter.plans.runs import SCALING_REPORT_SQL
from blotter.sources import read_table


def _quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.quality_report(clean(spark, tables_dir, "date_ts", "year", "arrest_label", "domestic_int"), period_col="year")


def _trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.trend_report(clean(spark, tables_dir, "year", "primary_type", "arrest_label", "domestic_int"), crime_families(spark, tables_dir))


def _scaling(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scaling.scaling_report(read_table(spark, tables_dir, "job_timings"))


def _test_weighted(spark: SparkSession, tables_dir: str) -> DataFrame:
    test = predictions(spark, tables_dir).filter(F.col("split") == F.lit("test"))
    return metrics.weighted_metrics(test, ["run_id", "model_name"])


def view_record_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean incident counts for the dashboard years."""
    return views.record_counts(_quality(spark, tables_dir))


def view_outcome_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrest rate by dashboard year."""
    return views.outcome_rate(_quality(spark, tables_dir))


def view_flag_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Domestic-incident rate by dashboard year."""
    return views.flag_rate(_quality(spark, tables_dir))


def view_top_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total clean incidents per category over all years, largest first, every category kept."""
    return views.top_categories(_trend(spark, tables_dir))


def view_category_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One yearly series summed over the trend sheet's eleven categories."""
    return views.category_trend(_trend(spark, tables_dir))


def view_category_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unweighted mean yearly share per category, largest first."""
    return views.category_share(_trend(spark, tables_dir))


def view_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean test AUC per model over logged runs."""
    return views.per_model_mean(test_aucs(predictions(spark, tables_dir)), "test_auc", "avg_test_auc")


def view_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean weighted test F1 per model over logged runs."""
    return views.per_model_mean(_test_weighted(spark, tables_dir), "weighted_f1", "avg_test_f1")


def view_precision_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean weighted test precision and recall per model."""
    return views.precision_recall(_test_weighted(spark, tables_dir))


def view_expected_gain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean expected arrest gain per model over logged runs."""
    return views.per_model_mean(expected_gain(spark, tables_dir), "expected_gain", "avg_expected_gain")


def view_strong_runtime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean strong-scaling runtime per worker count."""
    return views.runtime_by_workers(_scaling(spark, tables_dir), scaling.STRONG)


def view_weak_runtime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean weak-scaling runtime per worker count."""
    return views.runtime_by_workers(_scaling(spark, tables_dir), scaling.WEAK)


def view_strong_efficiency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summed strong-scaling efficiency per worker count."""
    return views.strong_efficiency(_scaling(spark, tables_dir))


def view_cost_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total cost index per test type and worker count."""
    return views.cost_growth(_scaling(spark, tables_dir))


def _over(report_sql: str, body: str) -> str:
    """A reference query over the report ``report_sql`` named ``r``."""
    return f"WITH r AS ({report_sql})\n{body}"


_YEARS = "('2024', '2025', '2026')"
_CATEGORIES = ", ".join(f"'{c}'" for c in views.TREND_CATEGORIES)
_TEST_WEIGHTED = f"SELECT * FROM ({WEIGHTED_METRICS_SQL}) AS w WHERE split = 'test'"

VIEW_RECORD_COUNTS_SQL = _over(
    QUALITY_REPORT_SQL,
    f"SELECT year, sum(row_count)::BIGINT AS record_count FROM r WHERE year IN {_YEARS} GROUP BY year",
)
VIEW_OUTCOME_RATE_SQL = _over(
    QUALITY_REPORT_SQL, f"SELECT year, avg(arrest_rate) AS arrest_rate FROM r WHERE year IN {_YEARS} GROUP BY year"
)
VIEW_FLAG_RATE_SQL = _over(
    QUALITY_REPORT_SQL,
    f"SELECT year, avg(domestic_rate) AS domestic_rate FROM r WHERE year IN {_YEARS} GROUP BY year",
)
VIEW_TOP_CATEGORIES_SQL = _over(
    TREND_REPORT_SQL,
    "SELECT primary_type, sum(crime_count)::BIGINT AS total_count FROM r GROUP BY primary_type"
    " ORDER BY total_count DESC, primary_type",
)
VIEW_CATEGORY_TREND_SQL = _over(
    TREND_REPORT_SQL,
    f"SELECT year, sum(crime_count)::BIGINT AS total_count FROM r WHERE primary_type IN ({_CATEGORIES})"
    " GROUP BY year ORDER BY year",
)
VIEW_CATEGORY_SHARE_SQL = _over(
    TREND_REPORT_SQL,
    "SELECT primary_type, avg(crime_share_pct) AS avg_share_pct FROM r GROUP BY primary_type"
    " ORDER BY avg_share_pct DESC, primary_type",
)
VIEW_AUC_SQL = _over(
    RANK_MODELS_SQL,
    "SELECT model_name, avg(test_auc) AS avg_test_auc FROM r GROUP BY model_name"
    " ORDER BY avg_test_auc DESC NULLS LAST, model_name",
)
VIEW_F1_SQL = _over(
    _TEST_WEIGHTED,
    "SELECT model_name, avg(weighted_f1) AS avg_test_f1 FROM r GROUP BY model_name ORDER BY avg_test_f1 DESC, model_name",
)
VIEW_PRECISION_RECALL_SQL = _over(
    _TEST_WEIGHTED,
    "SELECT model_name, avg(weighted_precision) AS avg_test_precision, avg(weighted_recall) AS avg_test_recall"
    " FROM r GROUP BY model_name",
)
VIEW_EXPECTED_GAIN_SQL = _over(
    EXPECTED_GAIN_SQL,
    "SELECT model_name, avg(expected_gain) AS avg_expected_gain FROM r GROUP BY model_name"
    " ORDER BY avg_expected_gain DESC, model_name",
)
VIEW_STRONG_RUNTIME_SQL = _over(
    SCALING_REPORT_SQL,
    "SELECT workers, avg(runtime_sec) AS avg_runtime_sec FROM r WHERE test_type = 'strong_scaling'"
    " GROUP BY workers ORDER BY workers",
)
VIEW_WEAK_RUNTIME_SQL = _over(
    SCALING_REPORT_SQL,
    "SELECT workers, avg(runtime_sec) AS avg_runtime_sec FROM r WHERE test_type = 'weak_scaling'"
    " GROUP BY workers ORDER BY workers",
)
VIEW_STRONG_EFFICIENCY_SQL = _over(
    SCALING_REPORT_SQL,
    "SELECT workers, sum(efficiency) AS sum_efficiency FROM r WHERE test_type = 'strong_scaling'"
    " GROUP BY workers ORDER BY workers",
)
VIEW_COST_GROWTH_SQL = _over(
    SCALING_REPORT_SQL,
    "SELECT test_type, workers, sum(cost_index) AS sum_cost_index FROM r GROUP BY test_type, workers"
    " ORDER BY test_type, workers",
)
