"""Null-safe ratios that keep ANSI mode on."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as double; null when either is null or den is 0."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def ratio_or_zero(num: Column | str, den: Column | str) -> Column:
    """num / den as double, with 0.0 for a zero or null denominator."""
    return F.coalesce(ratio(num, den), F.lit(0.0))


def pct_change(current: Column | str, previous: Column | str) -> Column:
    """100 * (current - previous) / previous; null when previous is null or 0."""
    cur, prev = _col(current).cast("double"), _col(previous).cast("double")
    return F.try_divide(F.lit(100.0) * (cur - prev), prev)
