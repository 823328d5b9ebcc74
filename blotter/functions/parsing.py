"""Timestamp parsing for incident date text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted incident time layouts: (shape the whole text must have, Spark datetime pattern).
# ISO with a 'T' and optional milliseconds, ISO with a space, and US 12-hour clock.
INCIDENT_TIME_FORMATS: list[tuple[str, str]] = [
    (r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}\z", "yyyy-MM-dd'T'HH:mm:ss.SSS"),
    (r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\z", "yyyy-MM-dd'T'HH:mm:ss"),
    (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z", "yyyy-MM-dd HH:mm:ss"),
    (r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} [AP]M\z", "MM/dd/yyyy hh:mm:ss a"),
]


# ISO layouts that Spark's own string-to-timestamp cast reads exactly as the pattern would.
_CASTABLE = {"yyyy-MM-dd'T'HH:mm:ss.SSS", "yyyy-MM-dd'T'HH:mm:ss", "yyyy-MM-dd HH:mm:ss"}


def parse_timestamp(text: Column | str, formats: Sequence[tuple[str, str]] = INCIDENT_TIME_FORMATS) -> Column:
    """Parse text as wall-clock time in the session zone; null when no layout fits.

    Each layout is tried only when the whole text has its exact shape, so
    partial matches and lenient fractions are rejected, and impossible dates
    (``2024-02-30``) come back null instead of raising under ANSI mode.
    ISO layouts go through the cast from string to timestamp, which is far
    cheaper per row than a pattern-based parse; once the shape is checked the
    two agree.
    """
    col = F.col(text) if isinstance(text, str) else text
    castable = [shape for shape, pattern in formats if pattern in _CASTABLE]
    attempts = []
    if castable:
        any_iso = "|".join(f"(?:{shape})" for shape in castable)
        attempts.append(F.when(col.rlike(any_iso), col.try_cast("timestamp")))
    attempts += [
        F.when(col.rlike(shape), F.try_to_timestamp(col, F.lit(pattern)))
        for shape, pattern in formats
        if pattern not in _CASTABLE
    ]
    return F.coalesce(*attempts) if len(attempts) > 1 else attempts[0]


def calendar_parts(ts: Column | str) -> dict[str, Column]:
    """Year, month (1-12) and hour (0-23) of a timestamp; null when it is null."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return {"year": F.year(col), "month": F.month(col), "hour": F.hour(col)}
