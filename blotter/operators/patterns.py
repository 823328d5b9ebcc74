"""Where and when incidents pile up: blocks that come up on many days, weeks that stand out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def repeat_blocks(incidents: DataFrame) -> DataFrame:
    """Per year and block: days with incidents, incidents, and the rank by days (ties share a rank).

    The rank comes from how many blocks have each number of days, at most 366 rows a year, so no
    task holds all blocks of a year.
    """
    blocks = incidents.groupBy("year", "block").agg(
        F.count_distinct(F.to_date("date_ts")).alias("incident_days"), F.count(F.lit(1)).alias("incident_count")
    )
    more_days = Window.partitionBy("year").orderBy(F.col("incident_days").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (
        blocks.groupBy("year", "incident_days").agg(F.count(F.lit(1)).alias("_blocks"))
        .select("year", "incident_days", (F.coalesce(F.sum("_blocks").over(more_days), F.lit(0)) + 1).cast("int").alias("rank"))
    )
    return blocks.join(ranks, ["year", "incident_days"]).select("year", "block", "incident_days", "incident_count", "rank")


def weekly_spikes(incidents: DataFrame, weeks: int = 8) -> DataFrame:
    """Weekly incidents per district and category against the ``weeks`` calendar weeks before.

    Weeks start on Monday; weeks without incidents count as 0 in the baseline. The baseline is null
    where the input does not reach back far enough, the z-score also where the baseline is constant.
    """
    week = F.to_date(F.date_trunc("week", "date_ts"))
    counts = incidents.groupBy(week.alias("week"), "district", "primary_type").agg(F.count(F.lit(1)).alias("incident_count"))
    first = incidents.agg(F.min(week)).scalar()
    days = F.datediff("week", F.lit("1970-01-05").cast("date"))
    before = Window.partitionBy("district", "primary_type").orderBy(days).rangeBetween(-7 * weeks, -7)
    total = F.coalesce(F.sum("incident_count").over(before), F.lit(0))
    squares = F.coalesce(F.sum(F.col("incident_count") * F.col("incident_count")).over(before), F.lit(0))
    # ``weeks`` squared times the variance, in whole numbers, so that a constant baseline gives exactly 0.
    spread = F.lit(weeks) * squares - total * total
    known = F.datediff("week", first) >= 7 * weeks
    return (
        counts.withColumns({"_total": total, "_spread": spread})
        .withColumns({
            "baseline_mean": F.when(known, F.col("_total") / F.lit(float(weeks))),
            "baseline_std": F.when(known, F.sqrt(F.col("_spread").cast("double")) / F.lit(float(weeks))),
        })
        .withColumn("z_score", F.when(F.col("_spread") > 0, (F.col("incident_count") - F.col("baseline_mean")) / F.col("baseline_std")))
        .select("week", "district", "primary_type", "incident_count", "baseline_mean", "baseline_std", "z_score")
    )
