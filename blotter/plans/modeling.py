"""Model jobs: samples and splits of clean incidents, encoders, features, fits and scores.

Splits are a column over the stored clean incidents, which are written once for
each version of the feed. Bounds, sizes and the many passes of a fit read stored
columns instead of cleaning the feed again, and so does the recovery of a lost executor.
"""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.config import fresh_work_path
from blotter.functions.hashing import uniform_sql
from blotter.models import training
from blotter.models.backtest import backtest
from blotter.models.features import CATEGORICAL, TimeFeatures, feature_pipeline, indexer
from blotter.operators import metrics, splits
from blotter.operators.splits import SAMPLE_SALT, SPLIT_SALT
from blotter.plans.inputs import clean, stored_incidents, with_clean

SCORE_COLUMNS = ["id", "split", "label", "probability", "prediction"]


def split_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored clean incidents with their time-based split."""
    return splits.temporal_split(stored_incidents(spark, tables_dir))


def _train(split_df: DataFrame) -> DataFrame:
    return split_df.filter(F.col("split") == F.lit("train")).persist(StorageLevel.MEMORY_AND_DISK)


def _held_out(split_df: DataFrame) -> DataFrame:
    return split_df.filter(F.col("split").isin("val", "test"))


def sample_with_floor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A seeded 5% row sample of clean incidents, or all of them when it has under 200 rows."""
    return splits.sample_with_floor(clean(spark, tables_dir)).select("id", "date_ts", "primary_type", "arrest_label")


def random_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded 70/15/15 split of clean incidents."""
    return splits.random_split(clean(spark, tables_dir)).select("id", "split")


def temporal_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split at 70% and 85% of the clean incidents' time span (random split when too few rows)."""
    return split_incidents(spark, tables_dir).select("id", "date_ts", "split")


def split_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, positive rows and positive rate of train, val and test."""
    return splits.split_profile(split_incidents(spark, tables_dir))


def trainability_guard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the training split is big and varied enough, per model family."""
    split_df = split_incidents(spark, tables_dir)
    return splits.trainability_guard(split_df.filter(F.col("split") == F.lit("train")))


def time_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Night and weekend indicators from the time-feature step of a saved, reloaded fitted model."""
    split_df = split_incidents(spark, tables_dir)
    fitted = feature_pipeline().fit(split_df.filter(F.col("split") == F.lit("train")))
    path = fresh_work_path(spark, "feature-model")
    fitted.write().overwrite().save(path)
    step = next(s for s in PipelineModel.load(path).stages if isinstance(s, TimeFeatures))
    return step.transform(split_df).select("id", "hour", "date_ts", "is_night", "is_weekend")


def index_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category, district and beat indexes fitted on train rows, applied to every row."""
    split_df = split_incidents(spark, tables_dir)
    model = indexer(CATEGORICAL).fit(split_df.filter(F.col("split") == F.lit("train")))
    return model.transform(split_df).select("id", "split", *[f"{c}_idx" for c in CATEGORICAL])


def feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each clean incident's feature vector as (id, slot, value) rows for its non-zero slots."""
    split_df = split_incidents(spark, tables_dir)
    model = feature_pipeline().fit(split_df.filter(F.col("split") == F.lit("train")))
    vectors = model.transform(split_df).select("id", F.unwrap_udt("features").alias("v"))
    # A sparse vector lists its filled slots, so a row yields as many pairs as it has values.
    slots = F.coalesce("v.indices", F.sequence(F.lit(0), F.size("v.values") - 1))
    pairs = vectors.select("id", F.explode(F.arrays_zip(slots.alias("slot"), F.col("v.values").alias("value"))).alias("p"))
    return pairs.select("id", "p.slot", "p.value").filter(F.col("value") != F.lit(0.0))


def _fit_and_score(spark: SparkSession, tables_dir: str, model_name: str) -> DataFrame:
    split_df = split_incidents(spark, tables_dir)
    # A fit keeps its own encoded rows, so the few passes before it read the stored columns they need.
    model = training.fit(split_df.filter(F.col("split") == F.lit("train")), model_name)
    scored = training.score(model, _held_out(split_df), keep=("id", "split", F.col("arrest_label").alias("label")))
    return scored.select(*SCORE_COLUMNS)


def train_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic regression (20 iterations) fitted on train, scoring val and test rows."""
    return _fit_and_score(spark, tables_dir, "logistic_regression")


def train_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded random forest of 40 trees fitted on train, scoring val and test rows."""
    return _fit_and_score(spark, tables_dir, "random_forest")


def train_gbt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded gradient-boosted trees (20 rounds) fitted on train, scoring val and test rows."""
    return _fit_and_score(spark, tables_dir, "gbt")


def tune_models_cross_validated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-fold grid search per family on train rows; refit and save each family's chosen setting."""
    train = _train(split_incidents(spark, tables_dir))
    results = []
    for name in training.CLASSIFIERS:
        grid, best = training.cross_validate(spark, train, name)
        best.write().overwrite().save(fresh_work_path(spark, f"tuned-{name}"))
        results.append(grid)
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def backtest_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUC of the three arrest classifiers for each quarter, trained on everything before it."""
    return backtest(clean(spark, tables_dir))


def score_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean incident scored by a saved and reloaded logistic-regression pipeline."""
    split_df = split_incidents(spark, tables_dir)
    model = training.fit(_train(split_df), "logistic_regression")
    path = fresh_work_path(spark, "scoring-model")
    model.write().overwrite().save(path)
    return training.score(PipelineModel.load(path), split_df, keep=("id",))


def baseline_metrics(spark: SparkSession, split_df: DataFrame) -> DataFrame:
    """The untuned baseline's status row with exact test AUC and positive-class metrics."""
    train = _train(split_df)
    test = split_df.filter(F.col("split") == F.lit("test"))
    sizes = split_df.agg(
        F.count_if(F.col("split") == "train").alias("train_rows"),
        F.count_if(F.col("split") == "test").alias("test_rows"),
        F.count_distinct(F.when(F.col("split") == "train", F.col("arrest_label"))).alias("train_labels"),
        F.count_distinct(F.when(F.col("split") == "test", F.col("arrest_label"))).alias("test_labels"),
    ).first()
    schema = "status string, train_rows bigint, test_rows bigint, test_auc double, f1 double, precision double, recall double"
    if sizes["train_rows"] < 10 or sizes["test_rows"] < 5:
        status = "insufficient_rows"
    elif sizes["train_labels"] < 2 or sizes["test_labels"] < 2:
        status = "single_class_split"
    else:
        status = "trained"
    if status != "trained":
        row = [(status, sizes["train_rows"], sizes["test_rows"], None, None, None, None)]
        return spark.createDataFrame(row, schema)
    model = training.fit_baseline(train, sizes["train_rows"])
    scored = training.score(model, test, keep=(F.col("arrest_label").alias("label"),)).withColumn("g", F.lit(1))
    auc = metrics.roc_auc(scored, ["g"]).select("g", "auc")
    pos = metrics.binary_metrics(scored, ["g"]).select("g", "f1", "precision", "recall")
    return auc.join(pos, "g").select(
        F.lit(status).alias("status"),
        F.lit(sizes["train_rows"]).cast("long").alias("train_rows"),
        F.lit(sizes["test_rows"]).cast("long").alias("test_rows"),
        F.col("auc").alias("test_auc"),
        "f1",
        "precision",
        "recall",
    )


def train_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Untuned logistic regression without time flags: status and positive-class test metrics."""
    return baseline_metrics(spark, split_incidents(spark, tables_dir))


_SPLIT_SQL = f"""
, b AS (SELECT epoch_us(min(date_ts)) AS lo, epoch_us(max(date_ts)) AS hi FROM clean),
cuts AS (SELECT lo, hi, lo + floor(0.70 * (hi - lo) + 0.5) AS c1, lo + floor(0.85 * (hi - lo) + 0.5) AS c2 FROM b),
t AS (
  SELECT c.*, CASE WHEN epoch_us(date_ts) <= c1 THEN 'train' WHEN epoch_us(date_ts) <= c2 THEN 'val'
                   ELSE 'test' END AS by_time,
         {uniform_sql('c.id', 42, SPLIT_SALT)} AS u
  FROM clean c, cuts
),
n AS (SELECT count(*) FILTER (WHERE by_time = 'train') AS tr, count(*) FILTER (WHERE by_time = 'val') AS va,
             count(*) FILTER (WHERE by_time = 'test') AS te FROM t),
split AS (
  SELECT t.*, CASE WHEN cuts.lo = cuts.hi OR tr < 5 OR va < 2 OR te < 2
                   THEN CASE WHEN u < 0.7 THEN 'train' WHEN u < 0.85 THEN 'val' ELSE 'test' END
                   ELSE by_time END AS split
  FROM t, n, cuts
)"""

TEMPORAL_SPLIT_SQL = with_clean(_SPLIT_SQL + "\nSELECT id, date_ts, split FROM split")

RANDOM_SPLIT_SQL = with_clean(f"""
SELECT id, CASE WHEN u < 0.7 THEN 'train' WHEN u < 0.85 THEN 'val' ELSE 'test' END AS split
FROM (SELECT id, {uniform_sql('id', 42, SPLIT_SALT)} AS u FROM clean) AS x
""")

SAMPLE_WITH_FLOOR_SQL = with_clean(f"""
, drawn AS (SELECT *, {uniform_sql('id', 42, SAMPLE_SALT)} < 0.05 AS in_sample FROM clean)
SELECT id, date_ts, primary_type, arrest_label FROM drawn
WHERE in_sample OR (SELECT count(*) FROM drawn WHERE in_sample) < 200
""")

SPLIT_PROFILE_SQL = with_clean(_SPLIT_SQL + """
, names AS (SELECT * FROM (VALUES ('train'), ('val'), ('test')) AS v(split))
SELECT names.split, count(s.id) AS rows, count(s.id) FILTER (WHERE s.arrest_label = 1.0) AS positive_rows,
       COALESCE(count(s.id) FILTER (WHERE s.arrest_label = 1.0)::DOUBLE / NULLIF(count(s.id), 0), 0.0)
         AS positive_rate
FROM names LEFT JOIN split s ON s.split = names.split GROUP BY names.split
""")

TRAINABILITY_GUARD_SQL = with_clean(_SPLIT_SQL + """
, st AS (SELECT count(*) AS train_rows, count(DISTINCT arrest_label) AS distinct_labels,
                count(DISTINCT primary_type) AS distinct_categories FROM split WHERE split = 'train')
SELECT m.model_name,
       CASE WHEN train_rows >= 200 AND distinct_labels >= 2 AND distinct_categories >= 2 THEN 'trainable'
            ELSE 'not_trained_tiny_data' END AS model_status,
       train_rows, distinct_labels, distinct_categories
FROM st, (VALUES ('logistic_regression'), ('random_forest'), ('gbt')) AS m(model_name)
""")


def _index_sql(col: str) -> str:
    return f"""
, {col}_idx AS (
  SELECT {col} AS v, CAST(row_number() OVER (ORDER BY count(*) DESC, {col}) - 1 AS DOUBLE) AS idx
  FROM split WHERE split = 'train' GROUP BY {col}
)"""


INDEX_CATEGORIES_SQL = with_clean(
    _SPLIT_SQL
    + "".join(_index_sql(c) for c in CATEGORICAL)
    + """
SELECT s.id, s.split,
       COALESCE(p.idx, (SELECT count(*) FROM primary_type_idx)::DOUBLE) AS primary_type_idx,
       COALESCE(d.idx, (SELECT count(*) FROM district_idx)::DOUBLE) AS district_idx,
       COALESCE(b.idx, (SELECT count(*) FROM beat_idx)::DOUBLE) AS beat_idx
FROM split s LEFT JOIN primary_type_idx p ON p.v = s.primary_type
LEFT JOIN district_idx d ON d.v = s.district LEFT JOIN beat_idx b ON b.v = s.beat
"""
)

FEATURE_VECTORS_SQL = with_clean(
    _SPLIT_SQL
    + "".join(_index_sql(c) for c in CATEGORICAL)
    + """
, k AS (SELECT (SELECT count(*) FROM primary_type_idx) AS kp, (SELECT count(*) FROM district_idx) AS kd),
f AS (
  SELECT s.*, p.idx AS pi, d.idx AS di, b.idx AS bi,
         CASE WHEN hour >= 20 OR hour <= 5 THEN 1 ELSE 0 END AS is_night,
         CASE WHEN dayofweek(date_ts) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend
  FROM split s LEFT JOIN primary_type_idx p ON p.v = s.primary_type
  LEFT JOIN district_idx d ON d.v = s.district LEFT JOIN beat_idx b ON b.v = s.beat
)
SELECT id, slot, value FROM (
  SELECT id, 0 AS slot, domestic_int::DOUBLE AS value FROM f
  UNION ALL SELECT id, 1, hour::DOUBLE FROM f
  UNION ALL SELECT id, 2, month::DOUBLE FROM f
  UNION ALL SELECT id, 3, is_night::DOUBLE FROM f
  UNION ALL SELECT id, 4, is_weekend::DOUBLE FROM f
  UNION ALL SELECT id, CAST(5 + pi AS INTEGER), 1.0 FROM f WHERE pi IS NOT NULL
  UNION ALL SELECT id, CAST(5 + kp + di AS INTEGER), 1.0 FROM f, k WHERE di IS NOT NULL
  UNION ALL SELECT id, CAST(5 + kp + kd + bi AS INTEGER), 1.0 FROM f, k WHERE bi IS NOT NULL
) AS x WHERE value <> 0
"""
)


REPORT_COLUMNS = [
    "model_name", "val_auc", "test_auc", "test_f1", "test_precision", "test_recall", "framework", "model_status",
    "best_model", "auc_rank", "auc_gap_vs_best", "auc_lift_vs_logreg", "bootstrap_acc_ci_low",
    "bootstrap_acc_ci_high", "business_metric_expected_arrest_gain", "train_rows", "val_rows", "test_rows",
    "test_positive_rows", "train_positive_rate", "val_positive_rate", "test_positive_rate", "run_ts",
]

_TUNED_METRICS_SCHEMA = (
    "model_name string, val_auc double, test_auc double, test_f1 double, test_precision double, "
    "test_recall double, framework string, model_status string"
)


def _tuned_metrics(scored: DataFrame) -> DataFrame:
    """Per model: validation and test AUC and weighted test metrics from scored held-out rows."""
    aucs = metrics.roc_auc(scored, ["model_name", "split"])
    pivot = aucs.groupBy("model_name").agg(
        F.max(F.when(F.col("split") == "val", F.col("auc"))).alias("val_auc"),
        F.max(F.when(F.col("split") == "test", F.col("auc"))).alias("test_auc"),
    )
    test = scored.filter(F.col("split") == F.lit("test"))
    weighted = metrics.weighted_metrics(test, ["model_name"]).select(
        "model_name",
        F.col("weighted_f1").alias("test_f1"),
        F.col("weighted_precision").alias("test_precision"),
        F.col("weighted_recall").alias("test_recall"),
    )
    return pivot.join(weighted, "model_name", "left").select(
        "model_name", "val_auc", "test_auc", "test_f1", "test_precision", "test_recall",
        F.lit("tuned").alias("framework"), F.lit("trained").alias("model_status"),
    )


def build_model_report(
    spark: SparkSession,
    incidents: DataFrame,
    tune: bool = True,
    sample_fraction: float = 0.05,
    run_ts=None,
) -> tuple[DataFrame, str]:
    """The model report over clean incidents, and the winning tuned model's name.

    Sample (with a floor), split by time, tune each family by cross-validation
    (or fit defaults with ``tune=False``), save every chosen pipeline, fit the
    untuned baseline, and rank on test AUC. The winner's pipeline is reloaded
    from storage to compute its bootstrap accuracy interval.
    """
    from blotter.schema import BASELINE_MODEL, TUNED_MODELS

    sample = splits.sample_with_floor(incidents, fraction=sample_fraction).checkpoint()
    split_df = splits.temporal_split(sample).checkpoint()
    train = _train(split_df)
    held_out = _held_out(split_df)
    guard = splits.trainability_guard(train).first()
    trainable = guard["model_status"] == "trainable"

    saved: dict[str, str] = {}
    tuned = spark.createDataFrame(
        [(m, None, None, None, None, None, "tuned", "not_trained_tiny_data") for m in TUNED_MODELS],
        _TUNED_METRICS_SCHEMA,
    )
    if trainable:

        @inheritable_thread_target(spark)
        def fit_and_score(name: str) -> DataFrame:
            model = training.cross_validate(spark, train, name)[1] if tune else training.fit(train, name)
            model.write().overwrite().save(saved[name])
            return training.score(
                model, held_out, keep=("id", "split", F.col("arrest_label").alias("label"))
            ).withColumn("model_name", F.lit(name))

        saved = {name: fresh_work_path(spark, f"model-{name}") for name in TUNED_MODELS}
        # Boosted trees are a long chain of short jobs, which leaves room for the other families.
        with ThreadPool(len(TUNED_MODELS)) as pool:
            scored_parts = pool.map(fit_and_score, TUNED_MODELS)
        scored = scored_parts[0]
        for part in scored_parts[1:]:
            scored = scored.unionByName(part)
        tuned = _tuned_metrics(scored.checkpoint())

    base = baseline_metrics(spark, split_df).select(
        F.lit(BASELINE_MODEL).alias("model_name"), F.lit(None).cast("double").alias("val_auc"), "test_auc",
        F.col("f1").alias("test_f1"), F.col("precision").alias("test_precision"),
        F.col("recall").alias("test_recall"), F.lit("baseline").alias("framework"),
        F.col("status").alias("model_status"),
    )
    model_rows = tuned.unionByName(base).withColumn("run_id", F.lit(0)).checkpoint()

    board = metrics.model_leaderboard(model_rows.select("run_id", "model_name", "test_auc"))
    winner = board.filter(F.col("best_model") == 1).first()["model_name"]

    profile = {r["split"]: r for r in splits.split_profile(split_df).collect()}
    ci_low = ci_high = None
    if winner in saved:
        reloaded = PipelineModel.load(saved[winner])
        test = split_df.filter(F.col("split") == F.lit("test"))
        scored_test = training.score(reloaded, test, keep=("id", F.col("arrest_label").alias("label")))
        ci = metrics.bootstrap_accuracy_ci(scored_test.withColumn("g", F.lit(1)), group=("g",)).first()
        if ci is not None:
            ci_low, ci_high = ci["ci_low"], ci["ci_high"]

    stamp = F.current_timestamp() if run_ts is None else F.lit(run_ts).cast("timestamp")
    report = model_rows.join(board.drop("test_auc"), ["run_id", "model_name"]).select(
        "model_name", "val_auc", "test_auc", "test_f1", "test_precision", "test_recall", "framework",
        "model_status", F.col("best_model").cast("int"), F.col("auc_rank").cast("int"), "auc_gap_vs_best",
        "auc_lift_vs_logreg",
        F.lit(ci_low).cast("double").alias("bootstrap_acc_ci_low"),
        F.lit(ci_high).cast("double").alias("bootstrap_acc_ci_high"),
        (F.col("test_recall") * F.lit(profile["test"]["positive_rows"])).alias(
            "business_metric_expected_arrest_gain"
        ),
        F.lit(profile["train"]["rows"]).cast("int").alias("train_rows"),
        F.lit(profile["val"]["rows"]).cast("int").alias("val_rows"),
        F.lit(profile["test"]["rows"]).cast("int").alias("test_rows"),
        F.lit(profile["test"]["positive_rows"]).cast("int").alias("test_positive_rows"),
        F.lit(profile["train"]["positive_rate"]).cast("double").alias("train_positive_rate"),
        F.lit(profile["val"]["positive_rate"]).cast("double").alias("val_positive_rate"),
        F.lit(profile["test"]["positive_rate"]).cast("double").alias("test_positive_rate"),
        stamp.alias("run_ts"),
    )
    train.unpersist()
    return report.select(*REPORT_COLUMNS), winner


def model_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample, split, tune, fit and compare the arrest classifiers; written as one CSV and audited."""
    from blotter.plans.storage import StageLog
    from blotter.config import work_path
    from blotter.sources import write_report_csv

    report, winner = build_model_report(spark, clean(spark, tables_dir))
    report = report.checkpoint()
    path = fresh_work_path(spark, "model-report")
    write_report_csv(report, path)
    log = StageLog(spark, work_path(spark, "audit", "runs"))
    log.add("ml_scaling", "success", path, 4, f"winner={winner}")
    log.flush()
    return report

TIME_FEATURES_SQL = with_clean("""
SELECT id, hour, date_ts, CASE WHEN hour >= 20 OR hour <= 5 THEN 1 ELSE 0 END AS is_night,
       CASE WHEN dayofweek(date_ts) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend
FROM clean
""")
