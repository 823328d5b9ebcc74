"""Category enrichment from a small dimension table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.schema import DEFAULT_FAMILY


def enrich_category(
    df: DataFrame,
    families: DataFrame,
    key: str = "primary_type",
    value: str = "crime_family",
    default: str = DEFAULT_FAMILY,
) -> DataFrame:
    """Attach ``value`` by an exact, case-sensitive left join on ``key``.

    Unmatched rows get ``default``. The dimension is reduced to one row per
    key first, so a repeated key can never multiply incident rows.
    """
    dim = families.filter(F.col(key).isNotNull()).groupBy(key).agg(F.min(value).alias(value))
    joined = df.join(dim, on=key, how="left")
    return joined.withColumn(value, F.coalesce(F.col(value), F.lit(default))).select(*df.columns, value)
