"""URL filters with history: every capture is judged by the list entries active when it was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_HOST = r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)"


def host_of(url: Column) -> Column:
    """Host of a URL in lower case, without a final dot; empty where there is none."""
    return F.rtrim(F.regexp_extract(F.lower(url), _HOST, 1), F.lit("."))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Dated list entries as periods: ``domain``, ``category``, ``since`` and ``until`` (excluded, null: open).

    ``entries`` has ``domain``, ``category``, ``listed`` (true: put on the list, false: taken off) and
    ``day``. Of entries of one day, putting on the list wins. Repeated and contradictory entries do no
    harm; entries without domain, day or ``listed`` are ignored; a null category is one of its own.
    """
    days = entries.where("domain IS NOT NULL AND day IS NOT NULL AND listed IS NOT NULL").select(
        F.rtrim(F.lower("domain"), F.lit(".")).alias("domain"), F.coalesce("category", F.lit("unspecified")).alias("category"), F.to_date("day").alias("since"), "listed"
    )
    days = days.groupBy("domain", "category", "since").agg(F.max("listed").alias("listed"))
    order = Window.partitionBy("domain", "category").orderBy("since")
    return days.withColumn("until", F.lead("since").over(order)).where("listed").drop("listed")


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``captures`` with their columns, ``blocked`` and ``categories``, by the list as it was when fetched.

    ``captures`` has ``url`` and ``fetched_at``. An entry covers its domain and all hosts below it,
    from its day on until the day it is taken off. Captures without URL, host or time are not
    blocked. Repeated captures are judged alike.

    Captures are judged once per host and day: a hot host costs a row a day in the as-of join.
    """
    named = captures.drop("blocked", "categories").withColumn("_host", host_of(F.col("url"))).withColumn("_day", F.to_date("fetched_at"))
    labels = F.split("_host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    asked = named.where("_host != '' AND _day IS NOT NULL").select("_host", "_day").distinct().withColumn("domain", F.explode(above))
    active = (F.col("_day") >= F.col("since")) & (F.col("until").isNull() | (F.col("_day") < F.col("until")))
    verdicts = (
        asked.join(validity_intervals(entries), "domain").where(active).groupBy("_host", "_day")
        .agg(F.sort_array(F.collect_set("category")).alias("categories"))
    )
    judged = named.join(verdicts, ["_host", "_day"], "left").drop("_host", "_day")
    return judged.withColumn("blocked", F.col("categories").isNotNull()).withColumn("categories", F.coalesce("categories", F.array().cast("array<string>")))
