"""Seeded pseudo-random draws that depend only on a key.

Spark's ``rand`` and ``randomSplit`` depend on partitioning, so a recomputed
task after an executor loss, or a different partition count, changes the
sample. These draws hash the key instead, so every rerun agrees.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HEX_DIGITS = 13  # 52 bits of the digest
_SCALE = float(16**_HEX_DIGITS)


def uniform(key: Column | str, seed: int, salt: str) -> Column:
    """A draw in [0, 1) from the md5 of ``seed:salt:key``.

    Use a different ``salt`` per purpose (sampling, splitting, folds) so the
    draws are independent of one another.
    """
    col = F.col(key) if isinstance(key, str) else key
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(salt), col.cast("string"))
    digits = F.substring(F.md5(text), 1, _HEX_DIGITS)
    return F.conv(digits, 16, 10).cast("double") / F.lit(_SCALE)


def fast_uniform(key: Column | str, seed: int, salt: str) -> Column:
    """A draw in [0, 1) from the 64-bit xxHash of (seed, salt, key).

    About twice as cheap per row as ``uniform``, for draws on hot aggregation
    paths; other engines cannot reproduce it, so use ``uniform`` where a
    draw must be recomputed outside Spark.
    """
    col = F.col(key) if isinstance(key, str) else key
    bits = F.xxhash64(F.lit(seed), F.lit(salt), col).bitwiseAND(F.lit((1 << 53) - 1))
    return bits.cast("double") / F.lit(float(1 << 53))


def uniform_sql(key_sql: str, seed: int, salt: str) -> str:
    """The same draw as DuckDB SQL text, for reference queries."""
    return (
        f"(('0x' || substr(md5('{seed}:{salt}:' || CAST({key_sql} AS VARCHAR)), 1, {_HEX_DIGITS}))::BIGINT"
        f" / {_SCALE!r})"
    )
