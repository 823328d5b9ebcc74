"""Yearly category reports: counts, rates, shares, changes and ranks.

Each report aggregates the incident rows once (map-side partial aggregation,
one shuffle keyed by the groups) and then runs its windows over the
aggregated rows, whose number is bounded by years times categories, not by
incident rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions import night_flag, pct_change, weekend_flag
from blotter.operators.enrich import enrich_category


def grouped_rates(
    df: DataFrame,
    by: Sequence[str],
    count_col: str = "crime_count",
    rates: dict[str, str] | None = None,
) -> DataFrame:
    """Row count and flag means per group."""
    rates = {"arrest_rate": "arrest_label", "domestic_rate": "domestic_int"} if rates is None else rates
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias(count_col), *[F.avg(src).alias(name) for name, src in rates.items()]
    )


def category_stats(df: DataFrame, families: DataFrame | None = None) -> DataFrame:
    """Count, arrest rate and domestic rate per year, category and family."""
    enriched = df if families is None else enrich_category(df, families)
    return grouped_rates(enriched, ["year", "primary_type", "crime_family"])


def share_of_period(
    stats: DataFrame, count_col: str = "crime_count", period: str = "year", out: str = "crime_share_pct"
) -> DataFrame:
    """100 * group count / the period's total count, over the whole period."""
    total = F.sum(count_col).over(Window.partitionBy(period))
    return stats.withColumn(out, F.lit(100.0) * F.col(count_col) / total)


def previous_count(
    stats: DataFrame,
    group: str = "primary_type",
    count_col: str = "crime_count",
    period: str = "year",
    out: str = "prev_count",
    strict: bool = False,
) -> DataFrame:
    """The group's count in its latest earlier period with rows.

    With ``strict`` only the immediately preceding period (``period - 1``)
    counts, so a gap gives null instead of a comparison across it.
    """
    w = Window.partitionBy(group).orderBy(period)
    prev = F.lag(count_col).over(w)
    if strict:
        prev = F.when(F.lag(period).over(w) == F.col(period) - 1, prev)
    return stats.withColumn(out, prev)


def period_over_period(
    stats: DataFrame,
    group: str = "primary_type",
    count_col: str = "crime_count",
    period: str = "year",
    out: str = "yoy_change_pct",
    strict: bool = False,
    keep_previous: bool = False,
) -> DataFrame:
    """Percent change against the group's previous period (see ``previous_count``)."""
    with_prev = previous_count(stats, group, count_col, period, "prev_count", strict)
    changed = with_prev.withColumn(out, pct_change(count_col, "prev_count"))
    return changed if keep_previous else changed.drop("prev_count")


def rank_in_period(
    stats: DataFrame,
    group: str = "primary_type",
    count_col: str = "crime_count",
    period: str = "year",
    out: str = "rank_in_year",
) -> DataFrame:
    """1, 2, ... within each period by count descending, ties by group text ascending."""
    w = Window.partitionBy(period).orderBy(F.col(count_col).desc(), F.col(group).asc())
    return stats.withColumn(out, F.row_number().over(w))


TREND_COLUMNS = [
    "year",
    "primary_type",
    "crime_family",
    "crime_count",
    "arrest_rate",
    "domestic_rate",
    "crime_share_pct",
    "yoy_change_pct",
    "rank_in_year",
]


def trend_order() -> list:
    """The report order: year descending, then rank."""
    return [F.col("year").desc(), F.col("rank_in_year").asc()]



def trend_report(df: DataFrame, families: DataFrame, strict_change: bool = False) -> DataFrame:
    """Per (year, category): count, rates, share of year, change and rank, with the family.

    Unsorted; ``trend_order()`` (year descending, then rank) is the report order.
    """
    stats = category_stats(df, families)
    report = (
        stats.transform(share_of_period)
        .transform(lambda s: period_over_period(s, strict=strict_change))
        .transform(rank_in_period)
    )
    return report.select(*TREND_COLUMNS)


def family_trend(df: DataFrame, families: DataFrame) -> DataFrame:
    """The trend report rolled up to crime families."""
    enriched = enrich_category(df, families)
    stats = grouped_rates(enriched, ["year", "crime_family"], "family_count", {"arrest_rate": "arrest_label"})
    out = share_of_period(stats, "family_count", out="share_pct").transform(
        lambda s: period_over_period(s, group="crime_family", count_col="family_count")
    )
    return out.select("year", "crime_family", "family_count", "arrest_rate", "share_pct", "yoy_change_pct")


def top_per_period(df: DataFrame, item: str, k: int = 10, period: str = "year") -> DataFrame:
    """The ``k`` items with most rows in each period: rank, count, share and arrest rate.

    Ties go to the smaller item text. The window runs over per-(period, item)
    counts, so its partitions hold one row per item, never incident rows.
    """
    stats = grouped_rates(df, [period, item], "incident_count", {"arrest_rate": "arrest_label"})
    ranked = share_of_period(stats, "incident_count", period, "share_pct").withColumn(
        "rank",
        F.row_number().over(Window.partitionBy(period).orderBy(F.col("incident_count").desc(), F.col(item))),
    )
    return ranked.filter(F.col("rank") <= k).select(
        period, "rank", item, "incident_count", "share_pct", "arrest_rate"
    )


def district_rates(df: DataFrame) -> DataFrame:
    """Count, share of year and both flag rates per (year, district text)."""
    stats = grouped_rates(df, ["year", "district"], "incident_count")
    return share_of_period(stats, "incident_count", out="share_pct").select(
        "year", "district", "incident_count", "share_pct", "arrest_rate", "domestic_rate"
    )


def time_of_week_rates(df: DataFrame) -> DataFrame:
    """Count and flag rates for night versus day and weekend versus weekday."""
    flagged = df.withColumns({"is_weekend": weekend_flag("date_ts"), "is_night": night_flag("hour")})
    return grouped_rates(flagged, ["is_weekend", "is_night"], "incident_count")


def rate_by_hour(df: DataFrame) -> DataFrame:
    """Count and arrest rate per hour of day, with the night indicator."""
    stats = grouped_rates(df, ["hour"], "incident_count", {"arrest_rate": "arrest_label"})
    return stats.select("hour", night_flag("hour").alias("is_night"), "incident_count", "arrest_rate")


def monthly_category_counts(df: DataFrame) -> DataFrame:
    """Count and arrest rate per (year, month, category)."""
    return grouped_rates(df, ["year", "month", "primary_type"], "incident_count", {"arrest_rate": "arrest_label"})


def rate_changes(
    df: DataFrame, item: str = "beat", period: str = "year", label: str = "arrest_label"
) -> DataFrame:
    """Per item and period: arrest rate against the item's previous period with rows.

    Both periods' counts come along, so readers can weigh swings of small
    items themselves. The window runs over per-(item, period) aggregates.
    """
    stats = df.groupBy(item, period).agg(F.count(F.lit(1)).alias("incident_count"), F.avg(label).alias("arrest_rate"))
    w = Window.partitionBy(item).orderBy(period)
    paired = stats.withColumns(
        {
            "prev_year": F.lag(period).over(w),
            "prev_count": F.lag("incident_count").over(w),
            "prev_arrest_rate": F.lag("arrest_rate").over(w),
        }
    )
    return paired.filter(F.col("prev_count").isNotNull()).select(
        item, period, "incident_count", "arrest_rate", "prev_year", "prev_count", "prev_arrest_rate",
        (F.col("arrest_rate") - F.col("prev_arrest_rate")).alias("rate_change"),
    )
