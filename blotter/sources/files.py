"""Ingest helpers: ordered source fallback, column-name hygiene, required columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from blotter.schema import REQUIRED_INCIDENT_COLUMNS


def read_first_available(
    spark: SparkSession,
    locations: Sequence[str],
    fmt: str = "parquet",
    declared: T.StructType | None = None,
    options: dict[str, str] | None = None,
) -> tuple[DataFrame, str]:
    """Read the first location that resolves; return the frame and the location used.

    Resolution lists files but runs no job. When no location resolves, the
    error names every location tried.
    """
    errors = []
    for location in locations:
        reader = spark.read.format(fmt).options(**(options or {}))
        if declared is not None:
            reader = reader.schema(declared)
        try:
            return reader.load(location), location
        except AnalysisException as exc:
            errors.append(f"{location}: {exc.getMessage() if hasattr(exc, 'getMessage') else exc}")
    raise FileNotFoundError("no readable source among: " + "; ".join(errors or ["(none given)"]))


def normalize_columns(df: DataFrame) -> DataFrame:
    """Lower-case and trim column names; inner spaces stay. Colliding names raise."""
    names = [c.strip().lower() for c in df.columns]
    seen: dict[str, str] = {}
    clashes = []
    for original, name in zip(df.columns, names):
        if name in seen:
            clashes.append(f"{seen[name]!r} and {original!r} -> {name!r}")
        seen.setdefault(name, original)
    if clashes:
        raise ValueError("column names collide once normalised: " + ", ".join(clashes))
    return df.toDF(*names)


def require_columns(df: DataFrame, required: Sequence[str] = REQUIRED_INCIDENT_COLUMNS) -> DataFrame:
    """Raise ``ValueError`` listing every required column the frame lacks."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {missing}")
    return df


def conform(df: DataFrame, declared: T.StructType) -> DataFrame:
    """Give ``df`` the declared columns and types; absent optional columns become typed nulls.

    Values that do not convert become null (``try_cast``) instead of failing
    the job under ANSI mode. Columns outside the declaration pass through
    after the declared ones.
    """
    from pyspark.sql import functions as F

    present = set(df.columns)
    typed = [
        (F.col(f.name).try_cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in declared.fields
    ]
    extra = [F.col(c) for c in df.columns if c not in {f.name for f in declared.fields}]
    return df.select(*typed, *extra)
