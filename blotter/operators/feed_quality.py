"""Feed-level quality checks: category text variants, late arrivals and correction churn."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions import ratio


def category_variants(raw: DataFrame, category: str = "primary_type") -> DataFrame:
    """Category texts that differ only by case or surrounding spaces, with their row counts.

    ``canonical`` is the trimmed, upper-cased text. Only canonical values
    written in more than one way are listed. The window runs over the
    per-variant counts (a handful per canonical value), not over rows.
    """
    counted = (
        raw.filter(F.col(category).isNotNull())
        .groupBy(F.upper(F.trim(F.col(category))).alias("canonical"), F.col(category).alias("variant"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    per_canonical = Window.partitionBy("canonical")
    return (
        counted.withColumns(
            {
                "variants": F.count(F.lit(1)).over(per_canonical),
                "share_pct": F.lit(100.0) * F.col("row_count") / F.sum("row_count").over(per_canonical),
            }
        )
        .filter(F.col("variants") > 1)
        .select("canonical", "variant", "row_count", "share_pct")
    )


def late_arrivals(parsed: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Per ingest day: rows with a parsed time, rows landing over ``late_after_days`` late, their share."""
    timed = parsed.filter(F.col("date_ts").isNotNull())
    late = F.col("ingested_at") > F.col("date_ts") + F.make_dt_interval(F.lit(late_after_days))
    out = timed.groupBy(F.to_date("ingested_at").alias("ingest_day")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late_rows")
    )
    return out.withColumn("late_share", ratio("late_rows", "rows"))


def correction_churn(updates: DataFrame) -> DataFrame:
    """Per corrected id: versions, deletes, distinct categories and arrest texts, first and last time.

    Exact copies count once. Everything is an aggregate with a map-side
    partial step, so an id corrected millions of times stays cheap.
    """
    unique = updates.distinct()
    return unique.groupBy("id").agg(
        F.count_distinct("updated_on").alias("versions"),
        F.count_if(F.col("op") == F.lit("delete")).alias("deletes"),
        F.count_distinct("primary_type").alias("distinct_categories"),
        F.count_distinct("arrest").alias("distinct_arrest_values"),
        F.min("updated_on").alias("first_update"),
        F.max("updated_on").alias("last_update"),
    )
