"""What was known about incidents at earlier times."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VALUES = ["date", "primary_type", "arrest", "domestic", "district", "beat"]


def incident_history(feed: DataFrame, updates: DataFrame) -> DataFrame:
    """Every version of every incident with the time from and up to which it was current.

    A version is an ``id`` and ``updated_on``; a correction replaces a feed row of the same version.
    Deletes end the version before and have no row. Copies are reduced before the shuffle, so a
    task holds the distinct versions of an id, not its rows.
    """
    versions = feed.select("id", "updated_on", F.struct(F.lit(0).alias("source"), F.lit("upsert").alias("op"), *VALUES).alias("v")).union(
        updates.select("id", "updated_on", F.struct(F.lit(1).alias("source"), "op", *VALUES).alias("v"))
    )
    following = F.lead("updated_on").over(Window.partitionBy("id").orderBy("updated_on"))
    return (
        versions.groupBy("id", "updated_on").agg(F.max("v").alias("v"))
        .select("id", F.col("updated_on").alias("valid_from"), following.alias("valid_to"), "v.*")
        .where("op != 'delete'")
        .select("id", "valid_from", "valid_to", *VALUES)
    )


def reporting_maturity(complete: DataFrame, landed: DataFrame) -> DataFrame:
    """Incidents and arrest rate per incident month, as known at the start of each month.

    ``complete`` holds the parsed, complete feed rows, ``landed`` every feed row's ``ingested_at``. There is one ``as_of`` after
    each month in which rows landed. An id counts with its newest version landed by then. Each
    change of an id's newest version adds to one month and takes from another; only these sums
    are carried forward over time.
    """
    def month_after(column: str):
        return F.add_months(F.trunc(column, "month"), 1)

    times = landed.select(month_after("ingested_at").alias("as_of")).distinct()
    version = F.struct("updated_on", F.trunc("date_ts", "month").alias("month"), F.col("arrest_label").alias("arrests"))
    by_id = Window.partitionBy("id").orderBy("as_of")
    newest = (
        complete.groupBy("id", month_after("ingested_at").alias("as_of")).agg(F.max(version).alias("v"))
        .withColumn("v", F.max("v").over(by_id))
        .withColumn("old", F.lag("v").over(by_id))
    )
    added = F.struct(F.col("v.month").alias("month"), F.lit(1).alias("n"), F.col("v.arrests").alias("arrests"))
    taken = F.struct(F.col("old.month").alias("month"), F.lit(-1).alias("n"), (-F.col("old.arrests")).alias("arrests"))
    changes = (
        newest.select("as_of", F.explode(F.array(added, taken)).alias("c")).where("c.month IS NOT NULL")
        .groupBy("as_of", F.col("c.month").alias("incident_month")).agg(F.sum("c.n").alias("n"), F.sum("c.arrests").alias("arrests"))
    )
    last = times.agg(F.max("as_of")).scalar()
    known = (
        changes.select(F.explode(F.sequence("as_of", last, F.expr("INTERVAL 1 MONTH"))).alias("as_of"), "incident_month", "n", "arrests")
        .groupBy("as_of", "incident_month").agg(F.sum("n").alias("incident_count"), F.sum("arrests").alias("arrests"))
        .where("incident_count > 0").join(times, "as_of", "left_semi")
    )
    final = F.max(F.when(F.col("as_of") == last, F.col("incident_count"))).over(Window.partitionBy("incident_month"))
    return known.select(
        "as_of", "incident_month", "incident_count", (F.col("arrests") / F.col("incident_count")).alias("arrest_rate"),
        (F.lit(100.0) * F.col("incident_count") / final).alias("completeness_pct"),
    )
