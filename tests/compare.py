"""Helpers for comparing a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections.abc import Sequence

import duckdb
import pandas as pd

TABLE_NAMES = [
    "incidents", "incident_updates", "crime_families", "model_predictions", "job_timings", "pipeline_log",
]


def tables_root() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1, from ``TEST_DATA_DIR``."""
    return os.environ["TEST_DATA_DIR"]


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return pd.Timestamp(value)
    if isinstance(value, pd.Timestamp):
        return None if pd.isna(value) else value.tz_localize(None) if value.tzinfo else value
    if hasattr(value, "item"):
        return _norm(value.item())
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    return value


def rows_of(df: pd.DataFrame, columns: Sequence[str]) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def assert_same_rows(spark_df, expected: pd.DataFrame, columns: Sequence[str] | None = None) -> None:
    got = spark_df.toPandas()
    cols = list(columns or got.columns)
    assert list(got.columns)[: len(cols)] == cols or set(cols) <= set(got.columns), (got.columns, cols)
    a, b = rows_of(got, cols), rows_of(expected, cols)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs reference {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"first differing row:\n spark     {x}\n reference {y}"
