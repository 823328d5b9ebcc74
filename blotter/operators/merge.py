"""Upserting a correction feed into the clean incident table.

For each id, the candidate with the greatest ``updated_on`` wins among the
stored row and every update (an update beats the stored row on an equal
time). A winning delete removes the id; a winning upsert supplies all
fields. Updates are cleaned like feed rows, so an incomplete upsert never
competes. Re-applying the same updates changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter import schema
from blotter.operators.cleaning import drop_incomplete, parse_incidents

MERGED_COLUMNS = [*schema.CLEAN_COLUMNS, "updated_on"]

# Candidate kinds; a larger kind wins a tie on updated_on.
_STORED, _UPDATE = 0, 1


def _candidates(target: DataFrame, updates: DataFrame) -> DataFrame:
    unique = updates.distinct()
    upserts = drop_incomplete(parse_incidents(unique.filter(F.col("op") == F.lit("upsert")))).select(
        F.col("id").cast("string").alias("id"),
        *[c for c in MERGED_COLUMNS if c != "id"],
        F.lit(_UPDATE).alias("_kind"),
        F.lit(False).alias("_delete"),
    )
    deletes = unique.filter(F.col("op") == F.lit("delete")).select(
        F.col("id").cast("string").alias("id"),
        *[F.lit(None).cast(schema.STORED_CLEAN[c].dataType).alias(c) for c in MERGED_COLUMNS if c not in ("id", "updated_on")],
        "updated_on",
        F.lit(_UPDATE).alias("_kind"),
        F.lit(True).alias("_delete"),
    ).select(*upserts.columns)
    stored = target.select(
        F.col("id").cast("string").alias("id"),
        *[c for c in MERGED_COLUMNS if c != "id"],
        F.lit(_STORED).alias("_kind"),
        F.lit(False).alias("_delete"),
    )
    return stored.unionByName(upserts).unionByName(deletes)


def resolve_updates(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Per id: the winning candidate and the action it implies.

    ``_action`` is ``keep`` (stored row stands, or the update equals it), ``update``, ``insert``,
    ``delete`` (stored id removed) or ``absent`` (a delete of an unknown id).
    One aggregation with map-side partial steps picks the winner, so an id
    corrected thousands of times is reduced before the shuffle.
    """
    cand = _candidates(target, updates)
    rest = [c for c in cand.columns if c not in ("id", "updated_on", "_kind")]
    win = F.max(F.struct("updated_on", "_kind", *rest)).alias("_win")
    had = F.max(F.when(F.col("_kind") == F.lit(_STORED), F.struct("updated_on", *rest))).alias("_had")
    picked = cand.groupBy("id").agg(win, had).select(
        "id", *[F.col(f"_win.{c}").alias(c) for c in ["updated_on", "_kind", *rest]], "_had"
    )
    action = (
        F.when((F.col("_kind") == F.lit(_STORED)) | F.col("_had").eqNullSafe(F.struct("updated_on", *rest)), F.lit("keep"))
        .when(F.col("_delete") & F.col("_had").isNotNull(), F.lit("delete"))
        .when(F.col("_delete"), F.lit("absent"))
        .when(F.col("_had").isNotNull(), F.lit("update"))
        .otherwise(F.lit("insert"))
    )
    return picked.withColumn("_action", action).drop("_had")


def merge_updates(target: DataFrame, updates: DataFrame) -> DataFrame:
    """The clean table after applying the updates."""
    resolved = resolve_updates(target, updates)
    return resolved.filter(~F.col("_delete")).select(*MERGED_COLUMNS)


def merge_counts(resolved: DataFrame) -> DataFrame:
    """One row: ids inserted, updated and deleted by a resolution."""
    named = {"inserted": "insert", "updated": "update", "deleted": "delete"}
    return resolved.agg(*[F.count_if(F.col("_action") == F.lit(a)).alias(n) for n, a in named.items()])
