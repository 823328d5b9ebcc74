"""Shared parts of vector search: which vectors count, and searching them cell by cell."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Vectors and queries that one task compares at most, about.
CELL_ROWS, CELL_QUERIES = 16384, 4096


def usable(vectors: DataFrame, allow_zero: bool = True) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of rows that can be searched.

    Left out: rows without id, null or empty vectors, those with null or non-finite components, of
    another length than most, and, unless allowed, those of zeros only. Repeated rows count once.
    """
    sound = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    if not allow_zero:
        sound &= F.exists("vector", lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    rows = rows.where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & sound)
    most = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (most.n if most else 0)).groupBy("vec_id").agg(F.min("vector").alias("vector"))


def matrix(table: pa.Table, name: str = "vector") -> np.ndarray:
    values = table.column(name).combine_chunks().flatten().to_numpy()
    return values.reshape(table.num_rows, -1)


def search_cells(points: DataFrame, queries: DataFrame, search: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Apply ``search`` to every pair of a slice of ``points`` and a block of ``queries`` of the same ``part``.

    Slices and blocks are cut by a hash of the id, so their size has a bound whatever the parts are like.
    """
    sizes = points.groupBy("part").agg(F.ceil(F.count("*") / CELL_ROWS).alias("slices")).join(
        queries.groupBy("part").agg(F.ceil(F.count("*") / CELL_QUERIES).alias("blocks")), "part"
    )

    def number(of: str) -> Column:
        return F.sequence(F.lit(0).cast("long"), F.col(of) - 1)

    keys = ["part", "slice", "block"]
    left = points.join(sizes, "part").withColumn("slice", F.pmod(F.xxhash64("vec_id"), "slices")).withColumn("block", F.explode(number("blocks")))
    right = queries.join(sizes, "part").withColumn("block", F.pmod(F.xxhash64("query_id"), "blocks")).withColumn("slice", F.explode(number("slices")))
    # Both sides may come from one table; new column names keep them apart.
    left, right = (x.drop("slices", "blocks") for x in (left, right))
    left, right = left.toDF(*left.columns), right.toDF(*right.columns)
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, schema)


class Best:
    """The k best candidates of each query so far, by score, ties to the smaller id."""

    def __init__(self, floor: np.ndarray, k: int):
        self.floor = floor
        self.scores = np.full((len(floor), k), -np.inf)
        self.ids = np.full((len(floor), k), np.iinfo(np.int64).max)

    def least(self) -> np.ndarray:
        """The score below which a candidate can't be among a query's k best."""
        return np.maximum(self.floor, self.scores[:, -1])

    def add(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Offer candidates ``ids`` with ``scores`` (queries ``rows`` x candidates)."""
        better = (scores >= self.least()[rows, None]).any(axis=1)
        rows, scores = rows[better], np.concatenate([self.scores[rows[better]], scores[better]], axis=1)
        ids = np.concatenate([self.ids[rows], np.broadcast_to(ids, (len(rows), len(ids)))], axis=1)
        order = np.lexsort((ids, -scores), axis=1)[:, : self.scores.shape[1]]
        self.scores[rows], self.ids[rows] = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)

    def table(self, query_ids: np.ndarray, score: pa.DataType) -> pa.Table:
        found = (self.scores > -np.inf) & (self.scores >= self.floor[:, None])
        return pa.table({"query_id": np.repeat(query_ids, found.sum(axis=1)), "vec_id": self.ids[found], "score": pa.array(self.scores[found]).cast(score)})
