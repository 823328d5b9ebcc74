"""Exact search for the largest inner products: a ball tree per shard, searched by branch and bound."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.storage import stored
from blotter.llm.vectors import CELL_ROWS, Best, matrix, search_cells, usable

#: Points in a leaf of the tree at most.
LEAF = 128


def _search_tree(points: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, best: Best) -> None:
    """Visit the balls of a tree built on the way down, the most promising half first.

    A ball with centre c and radius r holds no inner product with q above q·c + |q| r. Queries whose
    current k-th score is above that bound leave the ball out.
    """
    lengths = np.linalg.norm(queries, axis=1)

    def bound(own: np.ndarray, rows: np.ndarray) -> np.ndarray:
        centre = points[own].mean(axis=0)
        radius = np.sqrt(((points[own] - centre) ** 2).sum(axis=1).max())
        reach = queries[rows] @ centre + lengths[rows] * radius
        return reach + 1e-9 * (np.abs(reach) + 1)

    def visit(own: np.ndarray, rows: np.ndarray, reach: np.ndarray) -> None:
        rows = rows[reach >= best.least()[rows]]
        if not len(rows):
            return
        if len(own) <= LEAF:
            scores = queries[rows] @ points[own].T
            scores[query_ids[rows, None] == ids[own]] = -np.inf
            best.add(rows, scores, ids[own])
            return
        spread = points[own] - points[own].mean(axis=0)
        far = spread[(spread**2).sum(axis=1).argmax()]
        order = own[np.argsort(spread @ far, kind="stable")]
        halves = [order[: len(order) // 2], order[len(order) // 2 :]]
        reaches = [bound(half, rows) for half in halves]
        for i in sorted((0, 1), key=lambda i: -reaches[i].sum()):
            visit(halves[i], rows, reaches[i])

    if len(ids) and len(query_ids):
        every = np.arange(len(query_ids))
        visit(np.arange(len(ids)), every, bound(np.arange(len(ids)), every))


def exact_top_k(vectors: DataFrame, is_query, k: int, scale: int) -> DataFrame:
    """The ``k`` largest inner products of every query vector with all other vectors.

    ``vectors`` has ``vec_id`` and ``embedding``; rows for which the column ``is_query`` holds are the
    queries. Components count as floor(``scale`` * x), so scores are whole numbers, exact up to
    2**53. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller
    ``vec_id``. Which vectors take no part: see ``vectors.usable``.

    The first shard is searched alone; the k-th score found there is every other shard's floor.
    """
    rows = usable(vectors).withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))
    rows = stored(rows.withColumn("part", F.lit(0)), "search-vectors")
    queries = rows.where(is_query).select(F.col("vec_id").alias("query_id"), "vector", "part")
    shards = -(-rows.count() // CELL_ROWS)
    shard = F.pmod(F.xxhash64(F.lit("shard"), "vec_id"), F.lit(max(shards, 1)))

    def search(points: pa.Table, asked: pa.Table) -> pa.Table:
        best = Best(asked.column("floor").to_numpy(), k)
        if points.num_rows and asked.num_rows:
            _search_tree(matrix(points), points.column("vec_id").to_numpy(), matrix(asked), asked.column("query_id").to_numpy(), best)
        return best.table(asked.column("query_id").to_numpy(), pa.int64())

    schema = "query_id long, vec_id long, score long"
    found = stored(search_cells(rows.where(shard == 0), queries.withColumn("floor", F.lit(float("-inf"))), search, schema), "first-shard")
    floors = found.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score").cast("double")).alias("floor"))
    asked = queries.join(floors, "query_id", "left").withColumn("floor", F.coalesce("floor", F.lit(float("-inf"))))
    found = found.union(search_cells(rows.where(shard != 0), asked, search, schema))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
