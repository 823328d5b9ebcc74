"""0/1 indicators derived from text flags and incident times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def truthy_flag(value: Column | str, dtype: str = "int") -> Column:
    """1 when the text, lower-cased, is exactly ``true``; else 0 (never null).

    Padding, ``Y``, ``1`` and null all give 0. A boolean input goes through its
    text form, so ``true`` gives 1.
    """
    flag = F.when(F.lower(_col(value).cast("string")) == F.lit("true"), F.lit(1)).otherwise(F.lit(0))
    return flag.cast(dtype)


def night_flag(hour: Column | str, start: int = 20, end: int = 5) -> Column:
    """1 for hours at or after ``start`` or at or before ``end``; null hour gives 0."""
    h = _col(hour)
    return F.when((h >= start) | (h <= end), F.lit(1)).otherwise(F.lit(0))


def weekend_flag(ts: Column | str) -> Column:
    """1 when the timestamp falls on Saturday or Sunday (session zone); null gives 0."""
    return F.when(F.dayofweek(_col(ts)).isin(1, 7), F.lit(1)).otherwise(F.lit(0))
