"""Joins that stay even when one key holds a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is hot if it holds more than one row in so many; there are always fewer hot keys than that.
HOT_SHARE = 200


def join_per_key(rows: DataFrame, per_key: DataFrame, key: str, count: str) -> DataFrame:
    """Each of ``rows`` with the columns of its key's only row in ``per_key``; keys are never null.

    ``count`` is the column of ``per_key`` with the key's number of rows; it is dropped. The few
    hot keys are broadcast, so their rows stay where they are; all others are joined by a shuffle.
    """
    total = per_key.agg(F.sum(count)).first()[0] or 0
    is_hot = F.col(count) * HOT_SHARE > total
    hot = F.broadcast(per_key.where(is_hot).drop(count))
    others = rows.join(hot.select(key), key, "left_anti").join(per_key.where(~is_hot).drop(count), key)
    return rows.join(hot, key).unionByName(others)
