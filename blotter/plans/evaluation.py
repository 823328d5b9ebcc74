"""Evaluation jobs over logged model predictions (one row per run, model and scored incident)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import metrics, thresholds
from blotter.operators.merge import merge_updates
from blotter.plans.inputs import clean
from blotter.sources import read_table

PAIR = ["run_id", "model_name"]


def predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_predictions")


def run_models(preds: DataFrame) -> DataFrame:
    """Every (run, model) that has logged predictions."""
    return preds.select(*PAIR).distinct()


def test_aucs(preds: DataFrame) -> DataFrame:
    """(run, model, test_auc) for every logged model; null without test rows of both classes."""
    return run_models(preds).join(metrics.test_aucs(preds), PAIR, "left")


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC AUC per run, model and split."""
    return metrics.roc_auc(predictions(spark, tables_dir))


def models_on_corrected_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged models judged again on the outcomes that corrections have brought since."""
    merged = merge_updates(clean(spark, tables_dir), read_table(spark, tables_dir, "incident_updates"))
    outcomes = merged.select(F.col("id").cast("long").alias("incident_id"), F.col("arrest_label").alias("current"))
    return metrics.corrected_aucs(predictions(spark, tables_dir), outcomes)


def weighted_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Support-weighted F1, precision and recall per run, model and split."""
    return metrics.weighted_metrics(predictions(spark, tables_dir))


def binary_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive-class confusion counts and metrics at probability 0.5 per run, model and split."""
    return metrics.binary_metrics(predictions(spark, tables_dir))


def bootstrap_accuracy_ci(spark: SparkSession, tables_dir: str) -> DataFrame:
    """95% bootstrap interval of test accuracy per run and model (100 seeded resamples)."""
    test = predictions(spark, tables_dir).filter(F.col("split") == F.lit("test"))
    return metrics.bootstrap_accuracy_ci(test)


def choose_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each logged model's decision threshold by validation F1, and what it gives on test rows."""
    return thresholds.choose_thresholds(predictions(spark, tables_dir))


def rank_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense rank of models by test AUC within each run."""
    return metrics.rank_models(test_aucs(predictions(spark, tables_dir))).select(*PAIR, "test_auc", "auc_rank")


def select_best_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's winning tuned model by test AUC."""
    return metrics.select_best_model(test_aucs(predictions(spark, tables_dir)))


def model_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winner flag, rank, gap to best and lift over logistic regression per run and model."""
    return metrics.model_leaderboard(test_aucs(predictions(spark, tables_dir)))


def expected_gain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected arrests recovered: test recall (weighted and positive-class) times test positives."""
    preds = predictions(spark, tables_dir)
    gains = metrics.expected_gain(preds)
    return run_models(preds).join(gains, PAIR, "left").select(
        *PAIR,
        F.coalesce(F.col("test_positive_rows"), F.lit(0)).alias("test_positive_rows"),
        F.coalesce(F.col("expected_gain"), F.lit(0.0)).alias("expected_gain"),
        F.coalesce(F.col("positive_gain"), F.lit(0.0)).alias("positive_gain"),
    )


def model_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, model, split and tenth of the probability range: mean prediction against observed arrests."""
    return metrics.calibration(predictions(spark, tables_dir))


MODEL_CALIBRATION_SQL = """
SELECT run_id, model_name, split, CAST(least(floor(probability * 10), 9) AS INTEGER) AS bin, count(*) AS rows,
       avg(probability) AS mean_probability, avg(label) AS observed_rate
FROM model_predictions GROUP BY ALL
"""

_AUC_LEVELS_SQL = """
levels AS (
  SELECT run_id, model_name, split, probability,
         count(*) FILTER (WHERE label = 1.0) AS pos, count(*) FILTER (WHERE label = 0.0) AS neg
  FROM model_predictions GROUP BY ALL
), below AS (
  SELECT *, COALESCE(sum(neg) OVER (PARTITION BY run_id, model_name, split ORDER BY probability
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
  FROM levels
), auc AS (
  SELECT run_id, model_name, split, CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
         CASE WHEN sum(pos) > 0 AND sum(neg) > 0
              THEN sum(pos * (neg_below + neg / 2.0))::DOUBLE / (sum(pos)::DOUBLE * sum(neg)::DOUBLE) END AS auc
  FROM below GROUP BY ALL
)"""

ROC_AUC_SQL = f"WITH {_AUC_LEVELS_SQL} SELECT * FROM auc"

_CONFUSION_SQL = """
SELECT run_id, model_name, split,
       count(*) FILTER (WHERE {pred} AND label = 1.0) AS tp, count(*) FILTER (WHERE {pred} AND label <> 1.0) AS fp,
       count(*) FILTER (WHERE NOT {pred} AND label = 1.0) AS fn,
       count(*) FILTER (WHERE NOT {pred} AND label <> 1.0) AS tn
FROM model_predictions GROUP BY ALL"""


def _div0(num: str, den: str) -> str:
    return f"COALESCE(CAST({num} AS DOUBLE) / NULLIF(CAST({den} AS DOUBLE), 0), 0.0)"


def _f1(p: str, r: str) -> str:
    return _div0(f"2.0 * {p} * {r}", f"{p} + {r}")


WEIGHTED_METRICS_SQL = f"""
WITH c AS ({_CONFUSION_SQL.format(pred='prediction = 1.0')}),
r AS (
  SELECT *, tp + fp + fn + tn AS rows,
         {_div0('tp', 'tp + fp')} AS p1, {_div0('tp', 'tp + fn')} AS r1,
         {_div0('tn', 'tn + fn')} AS p0, {_div0('tn', 'tn + fp')} AS r0
  FROM c
), w AS (SELECT *, {_div0('tp + fn', 'rows')} AS w1, {_div0('tn + fp', 'rows')} AS w0 FROM r)
SELECT run_id, model_name, split, rows,
       w0 * {_f1('p0', 'r0')} + w1 * {_f1('p1', 'r1')} AS weighted_f1,
       w0 * p0 + w1 * p1 AS weighted_precision, w0 * r0 + w1 * r1 AS weighted_recall
FROM w
"""

BINARY_METRICS_SQL = f"""
WITH c AS ({_CONFUSION_SQL.format(pred='probability >= 0.5')}),
r AS (SELECT *, {_div0('tp', 'tp + fp')} AS precision, {_div0('tp', 'tp + fn')} AS recall FROM c)
SELECT run_id, model_name, split, tp, fp, fn, tn, {_f1('precision', 'recall')} AS f1, precision, recall FROM r
"""

_TEST_AUCS_SQL = f"""
WITH {_AUC_LEVELS_SQL},
pairs AS (SELECT DISTINCT run_id, model_name FROM model_predictions),
t AS (SELECT p.run_id, p.model_name, a.auc AS test_auc FROM pairs p
      LEFT JOIN auc a ON a.run_id = p.run_id AND a.model_name = p.model_name AND a.split = 'test')"""

RANK_MODELS_SQL = f"""{_TEST_AUCS_SQL}
SELECT run_id, model_name, test_auc,
       CAST(dense_rank() OVER (PARTITION BY run_id ORDER BY test_auc DESC NULLS LAST) AS INTEGER) AS auc_rank
FROM t
"""

_BEST_SQL = """
best AS (
  SELECT run_id, model_name AS best_model_name, test_auc AS best_test_auc FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY COALESCE(test_auc, -1.0) DESC,
           CASE model_name WHEN 'logistic_regression' THEN 0 WHEN 'random_forest' THEN 1 ELSE 2 END) AS r
    FROM t WHERE model_name IN ('logistic_regression', 'random_forest', 'gbt')) AS x
  WHERE r = 1
)"""

SELECT_BEST_MODEL_SQL = f"{_TEST_AUCS_SQL}, {_BEST_SQL} SELECT * FROM best"

MODEL_LEADERBOARD_SQL = f"""{_TEST_AUCS_SQL}, {_BEST_SQL}
SELECT t.run_id, t.model_name, t.test_auc,
       CASE WHEN t.model_name = b.best_model_name THEN 1 ELSE 0 END AS best_model,
       CAST(dense_rank() OVER (PARTITION BY t.run_id ORDER BY t.test_auc DESC NULLS LAST) AS INTEGER) AS auc_rank,
       CASE WHEN t.test_auc IS NOT NULL THEN max(t.test_auc) OVER (PARTITION BY t.run_id) - t.test_auc END
         AS auc_gap_vs_best,
       CASE WHEN t.test_auc IS NOT NULL THEN t.test_auc - COALESCE(max(CASE WHEN t.model_name = 'logistic_regression'
            THEN t.test_auc END) OVER (PARTITION BY t.run_id), 0.0) END AS auc_lift_vs_logreg
FROM t LEFT JOIN best b ON b.run_id = t.run_id
"""

EXPECTED_GAIN_SQL = f"""
WITH c AS ({_CONFUSION_SQL.format(pred='prediction = 1.0')}),
r AS (
  SELECT run_id, model_name, tp + fn AS pos,
         {_div0('tp + fn', 'tp + fp + fn + tn')} * {_div0('tp', 'tp + fn')}
         + {_div0('tn + fp', 'tp + fp + fn + tn')} * {_div0('tn', 'tn + fp')} AS weighted_recall
  FROM c WHERE split = 'test'
), b AS (
  SELECT run_id, model_name, {_div0('tp', 'tp + fn')} AS recall
  FROM ({_CONFUSION_SQL.format(pred='probability >= 0.5')}) AS x WHERE split = 'test'
), pairs AS (SELECT DISTINCT run_id, model_name FROM model_predictions)
SELECT p.run_id, p.model_name, COALESCE(r.pos, 0) AS test_positive_rows,
       COALESCE(r.weighted_recall * r.pos, 0.0) AS expected_gain, COALESCE(b.recall * r.pos, 0.0) AS positive_gain
FROM pairs p LEFT JOIN r USING (run_id, model_name) LEFT JOIN b USING (run_id, model_name)
"""

CHOOSE_THRESHOLDS_SQL = """
WITH levels AS (
  SELECT DISTINCT run_id, model_name, probability AS threshold FROM model_predictions WHERE split = 'val'
), val AS (
  SELECT l.*, 2.0::DOUBLE * count(*) FILTER (WHERE label = 1 AND probability >= threshold)
              / (count(*) FILTER (WHERE label = 1) + count(*) FILTER (WHERE probability >= threshold)) AS val_f1
  FROM levels AS l JOIN model_predictions AS p ON p.run_id = l.run_id AND p.model_name = l.model_name AND split = 'val'
  GROUP BY ALL HAVING count(*) FILTER (WHERE label = 1) > 0
), best AS (
  SELECT * FROM val QUALIFY row_number() OVER (PARTITION BY run_id, model_name ORDER BY val_f1 DESC, threshold DESC) = 1
), test AS (
  SELECT run_id, model_name, threshold, val_f1, count(*) FILTER (WHERE split = 'test') AS n,
         count(*) FILTER (WHERE split = 'test' AND label = 1)::DOUBLE AS pos,
         count(*) FILTER (WHERE split = 'test' AND probability >= threshold)::DOUBLE AS called,
         count(*) FILTER (WHERE split = 'test' AND probability >= threshold AND label = 1) AS hits,
         count(*) FILTER (WHERE split = 'test' AND probability >= 0.5)::DOUBLE AS called_half,
         count(*) FILTER (WHERE split = 'test' AND probability >= 0.5 AND label = 1) AS hits_half
  FROM model_predictions LEFT JOIN best USING (run_id, model_name) GROUP BY ALL
)
SELECT run_id, model_name, threshold, val_f1,
       CASE WHEN n > 0 AND threshold IS NOT NULL THEN COALESCE(2 * hits / nullif(called + pos, 0), 0) END AS test_f1,
       CASE WHEN n > 0 AND threshold IS NOT NULL THEN COALESCE(hits / nullif(called, 0), 0) END AS test_precision,
       CASE WHEN n > 0 AND threshold IS NOT NULL THEN COALESCE(hits / nullif(pos, 0), 0) END AS test_recall,
       CASE WHEN n > 0 THEN COALESCE(2 * hits_half / nullif(called_half + pos, 0), 0) END AS test_f1_at_half
FROM test
"""
