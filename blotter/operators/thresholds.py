"""Decision thresholds of scored models, chosen on validation rows and judged on test rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions import ratio_or_zero

GROUP = ["run_id", "model_name"]


def best_thresholds(scored: DataFrame) -> DataFrame:
    """Per run and model the score with the highest F1 as threshold; among equals the highest score.

    Scores are summed from the top in slices of a thousandth each, and every slice starts from the
    total of those above it, so a model's rows are spread over tasks.
    """
    cut = F.floor(F.col("probability") * 1000)
    levels = scored.groupBy(*GROUP, cut.alias("_slice"), "probability").agg(
        F.count_if(F.col("label") == 1.0).alias("_pos"), F.count(F.lit(1)).alias("_all")
    )
    above = Window.partitionBy(*GROUP).orderBy(F.col("_slice").desc()).rowsBetween(Window.unboundedPreceding, -1)
    slices = (
        levels.groupBy(*GROUP, "_slice").agg(F.sum("_pos").alias("_p"), F.sum("_all").alias("_a"))
        .select(
            *GROUP, "_slice", F.coalesce(F.sum("_p").over(above), F.lit(0)).alias("_p"), F.coalesce(F.sum("_a").over(above), F.lit(0)).alias("_a"),
            F.sum("_p").over(Window.partitionBy(*GROUP)).alias("_positives"),
        )
    )
    inside = Window.partitionBy(*GROUP, "_slice").orderBy(F.col("probability").desc()).rowsBetween(Window.unboundedPreceding, 0)
    hits, predicted = F.col("_p") + F.sum("_pos").over(inside), F.col("_a") + F.sum("_all").over(inside)
    return (
        levels.join(slices, [*GROUP, "_slice"]).where("_positives > 0")
        .select(*GROUP, F.struct((2 * hits / (predicted + F.col("_positives"))).alias("f1"), "probability").alias("_best"))
        .groupBy(*GROUP).agg(F.max("_best").alias("_best"))
        .select(*GROUP, F.col("_best.probability").alias("threshold"), F.col("_best.f1").alias("val_f1"))
    )


def choose_thresholds(scored: DataFrame) -> DataFrame:
    """Per run and model the threshold with the best validation F1, and test metrics at it and at 0.5.

    Without a positive validation row there is no threshold; without test rows no test metric.
    """
    chosen = best_thresholds(scored.where("split = 'val'"))
    test, positive = F.col("split") == "test", F.col("label") == 1.0
    over, over_half = F.col("probability") >= F.col("threshold"), F.col("probability") >= 0.5
    counts = scored.join(chosen, GROUP, "left").groupBy(*GROUP, "threshold", "val_f1").agg(
        F.count_if(test).alias("_rows"), F.count_if(test & positive).alias("_pos"),
        F.count_if(test & over).alias("_over"), F.count_if(test & over & positive).alias("_hits"),
        F.count_if(test & over_half).alias("_over_half"), F.count_if(test & over_half & positive).alias("_hits_half"),
    )
    known = (F.col("_rows") > 0) & F.col("threshold").isNotNull()
    return counts.select(
        *GROUP, "threshold", "val_f1",
        F.when(known, ratio_or_zero(2 * F.col("_hits"), F.col("_over") + F.col("_pos"))).alias("test_f1"),
        F.when(known, ratio_or_zero("_hits", "_over")).alias("test_precision"),
        F.when(known, ratio_or_zero("_hits", "_pos")).alias("test_recall"),
        F.when(F.col("_rows") > 0, ratio_or_zero(2 * F.col("_hits_half"), F.col("_over_half") + F.col("_pos"))).alias("test_f1_at_half"),
    )
