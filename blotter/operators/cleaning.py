"""Cleaning: parse times, derive flags, drop incomplete rows, keep the latest version.

The clean incident table holds one row per incident id: the complete version
(id, parsed time, category, district and beat all present) with the greatest
``updated_on``. Nothing is trimmed or case-folded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter import schema
from blotter.functions import calendar_parts, parse_timestamp, truthy_flag
from blotter.functions.parsing import INCIDENT_TIME_FORMATS


def with_incident_time(
    df: DataFrame, text_col: str = "date", out_col: str = "date_ts", formats=INCIDENT_TIME_FORMATS
) -> DataFrame:
    """Add the parsed timestamp and its year, month and hour."""
    ts = parse_timestamp(text_col, formats)
    return df.withColumn(out_col, ts).withColumns(calendar_parts(out_col))


def with_outcome_flags(df: DataFrame, arrest_col: str = "arrest", domestic_col: str = "domestic") -> DataFrame:
    """Add ``arrest_label`` (double) and ``domestic_int`` (int) from the text flags."""
    return df.withColumns(
        {"arrest_label": truthy_flag(arrest_col, "double"), "domestic_int": truthy_flag(domestic_col, "int")}
    )


def parse_incidents(df: DataFrame) -> DataFrame:
    """Every raw row with its derived time, calendar parts and flags; nothing dropped."""
    return df.transform(with_incident_time).transform(with_outcome_flags)


def is_complete(fields: Sequence[str] = schema.COMPLETE_FIELDS):
    """A predicate true when every listed field is non-null (blank text counts as present)."""
    cond = F.lit(True)
    for f in fields:
        cond = cond & F.col(f).isNotNull()
    return cond


def drop_incomplete(df: DataFrame, fields: Sequence[str] = schema.COMPLETE_FIELDS) -> DataFrame:
    """Keep rows whose listed fields are all non-null; repeated rows stay repeated."""
    return df.filter(is_complete(fields))


def latest_versions(df: DataFrame, key: str = "id", order: str = "updated_on") -> DataFrame:
    """One row per ``key``: the row with the greatest ``order``.

    Spark keeps only the first row per key within each task before it shuffles, so a key with
    millions of copies or versions sends one row per task. Ties on ``order`` resolve by the
    remaining columns, so the result is deterministic.
    """
    rest = [c for c in df.columns if c not in (key, order)]
    newest = Window.partitionBy(key).orderBy(*[F.col(c).desc() for c in [order, *rest]])
    return df.withColumn("_place", F.row_number().over(newest)).where(F.col("_place") == 1).drop("_place")


def clean_incidents(
    raw: DataFrame,
    keep: Sequence[str] = ("updated_on",),
    key: str = "id",
    order: str = "updated_on",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """The clean incident table from a raw feed.

    Columns: the required text columns, the derived ones, then ``keep``; or
    just ``columns`` (plus the id) when given. Completeness is checked on
    every required field first, and only the output columns travel through
    the deduplication shuffle, so a report needing four columns shuffles
    four columns.
    """
    out = list(dict.fromkeys([key, *columns])) if columns is not None else [*schema.CLEAN_COLUMNS, *keep]
    parsed = parse_incidents(raw)
    carried = [c for c in dict.fromkeys([*out, order]) if c in parsed.columns]
    complete = drop_incomplete(parsed).select(*carried)
    latest = latest_versions(complete, key=key, order=order)
    return latest.withColumn(key, F.col(key).cast("string")).select(*[c for c in out if c in latest.columns])


def incident_rejects(raw: DataFrame, key: str = "id", order: str = "updated_on") -> DataFrame:
    """Every raw row that cleaning leaves out, with the first reason that applies.

    Reasons, in order: ``bad_date`` (no parsed time), ``missing_field`` (id,
    category, district or beat null), ``superseded`` (a complete row of the
    same id is newer) and ``duplicate`` (a copy of the kept row).

    Complete rows are first counted per (id, version, input partition); the
    per-id decision runs on those counts, whose size per id is bounded by
    versions times input partitions. The counts are then dealt out by input
    partition, and rows are regenerated from them, so a group of copies holding
    a third of the feed is written by as many tasks as read it.
    """
    parsed = parse_incidents(raw).select(key, order, "date", "date_ts", "primary_type", "district", "beat")
    bad_date = parsed.filter(F.col("date_ts").isNull()).select(
        key, order, "date", F.lit("bad_date").alias("reason")
    )
    missing = parsed.filter(
        F.col("date_ts").isNotNull() & ~is_complete([key, "primary_type", "district", "beat"])
    ).select(key, order, "date", F.lit("missing_field").alias("reason"))

    complete = drop_incomplete(parsed, [key, "date_ts", "primary_type", "district", "beat"])
    counts = complete.groupBy(key, order, "date", F.spark_partition_id().alias("_part")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    per_id = Window.partitionBy(key)
    per_version = Window.partitionBy(key, order)
    decided = counts.withColumns(
        {
            "_latest": F.max(order).over(per_id),
            "_first": F.min(F.struct("_part", "date")).over(per_version),
        }
    )
    emitted = decided.withColumns(
        {
            "reason": F.when(F.col(order) < F.col("_latest"), F.lit("superseded")).otherwise(F.lit("duplicate")),
            "_emit": F.when(F.col(order) < F.col("_latest"), F.col("_n"))
            .when(F.struct("_part", "date") == F.col("_first"), F.col("_n") - 1)
            .otherwise(F.col("_n")),
        }
    ).filter(F.col("_emit") > 0)
    tasks = int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    regenerated = emitted.repartition(tasks, "_part", key, order).select(
        key, order, "date", "reason", F.explode(F.array_repeat(F.lit(0), F.col("_emit").cast("int"))).alias("_copy")
    ).drop("_copy")
    return bad_date.unionByName(missing).unionByName(regenerated)
