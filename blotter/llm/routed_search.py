"""Approximate nearest neighbours by learned partitions.

A neighbour graph of a sample is cut into balanced parts that keep neighbours together. A small
classifier learns to tell a vector's part from the vector. It files every vector under its likeliest
part and sends every query to its several likeliest parts, where all vectors are ranked exactly.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.storage import stored
from blotter.llm.vectors import Best, matrix, search_cells, usable

#: Vectors that the graph and the classifier are made from at most.
SAMPLE = 8192
#: Fewest and most parts of the graph; the sample has at least 32 vectors for each.
PARTS = (16, SAMPLE // 32)
#: Neighbours of a vector in the graph.
NEIGHBOURS = 20
#: Share of the sample's neighbours that the visited parts must hold; sets how many parts a query visits.
RECALL = 0.94


class Router(NamedTuple):
    weights: np.ndarray
    visits: int

    def chances(self, vectors: np.ndarray) -> np.ndarray:
        return _logits(vectors) @ self.weights


def _logits(vectors: np.ndarray) -> np.ndarray:
    unit = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
    return np.concatenate([unit, np.ones((len(unit), 1))], axis=1)


def neighbour_graph(vectors: np.ndarray, neighbours: int) -> np.ndarray:
    """For each vector the others with the largest inner products."""
    found = []
    for start in range(0, len(vectors), 256):
        scores = vectors[start : start + 256] @ vectors.T
        scores[np.arange(len(scores)), start + np.arange(len(scores))] = -np.inf
        found.append(np.argpartition(-scores, neighbours - 1, axis=1)[:, :neighbours])
    return np.concatenate(found)


def balanced_parts(vectors: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 15) -> np.ndarray:
    """Cut the graph into parts of nearly equal size with few neighbours apart.

    Starts from halving along the widest direction; then vertices move to the part that holds most
    of their neighbours, those with the clearest preference first, as long as there is room.
    """
    part = np.zeros(len(vectors), np.int64)
    for _ in range(parts.bit_length() - 1):
        old, part = part, 2 * part
        for x in np.unique(old):
            own = np.flatnonzero(old == x)
            centred = vectors[own] - vectors[own].mean(axis=0)
            along = centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1]
            part[own[np.argsort(along, kind="stable")[len(own) // 2 :]]] += 1
    room = int(np.ceil(1.1 * len(vectors) / parts))
    owner = np.repeat(np.arange(len(graph)), graph.shape[1])
    for _ in range(rounds):
        votes = np.bincount(owner * parts + part[graph.ravel()], minlength=len(graph) * parts)
        votes += np.bincount(graph.ravel() * parts + part[owner], minlength=len(graph) * parts)
        votes = votes.reshape(-1, parts)
        wish = votes.argmax(axis=1)
        gain = votes[np.arange(len(votes)), wish] - votes[np.arange(len(votes)), part]
        sizes = np.bincount(part, minlength=parts)
        for i in np.argsort(-gain, kind="stable")[: np.count_nonzero(gain > 0)]:
            if sizes[wish[i]] < room:
                sizes[part[i]] -= 1
                sizes[wish[i]] += 1
                part[i] = wish[i]
    return part


def parts_for(count: int) -> int:
    """Parts for a table of ``count`` vectors: a power of two that grows with the square root of the table."""
    least, most = PARTS
    return min(most, max(least, 1 << max(0, int(np.ceil(np.log2(max(count, 1)) / 2)) - 3)))


def fit_router(vectors: np.ndarray, parts: int = PARTS[0], recall: float = RECALL) -> Router:
    """Learn the parts from a sample and choose how many of them a query visits."""
    if len(vectors) <= NEIGHBOURS * parts:
        return Router(np.zeros((vectors.shape[1] + 1, 1)), 1)
    graph = neighbour_graph(vectors, NEIGHBOURS)
    part = balanced_parts(vectors, graph, parts)
    # A vector's target is where its neighbours lie, itself included.
    target = np.bincount(np.repeat(np.arange(len(graph)), NEIGHBOURS) * parts + part[graph.ravel()], minlength=len(graph) * parts).reshape(-1, parts) / (2 * NEIGHBOURS)
    target[np.arange(len(part)), part] += 0.5
    inputs, weights = _logits(vectors), np.zeros((vectors.shape[1] + 1, parts))
    speed, scale = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, 301):  # Adam on the cross-entropy
        guess = inputs @ weights
        guess = np.exp(guess - guess.max(axis=1, keepdims=True))
        slope = inputs.T @ (guess / guess.sum(axis=1, keepdims=True) - target) / len(inputs)
        speed, scale = 0.9 * speed + 0.1 * slope, 0.999 * scale + 0.001 * slope**2
        weights -= 0.2 * (speed / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.999**step)) + 1e-9)
    order = np.argsort(-(inputs @ weights), axis=1)
    filed = order[:, 0]
    place = np.argsort(order, axis=1)  # place of each part in a query's order
    needed = place[np.repeat(np.arange(len(graph)), NEIGHBOURS), filed[graph.ravel()]]
    held = np.cumsum(np.bincount(needed, minlength=parts)) / len(needed)
    return Router(weights, int(np.searchsorted(held, recall)) + 1)


def approximate_neighbours(vectors: DataFrame, is_query, k: int, sample: int = SAMPLE, parts: int | None = None, recall: float = RECALL) -> DataFrame:
    """The ``k`` nearest vectors (largest inner product) found for every query vector.

    ``vectors`` has ``vec_id`` and ``embedding``; rows for which the column ``is_query`` holds are the
    queries. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, exact for those found;
    ties go to the smaller ``vec_id``. Vectors of zeros and those that ``vectors.usable`` leaves out
    take no part. Every vector is filed, in one part; ``parts`` is a power of two, by
    default that of :func:`parts_for`. Queries visit further parts where the likeliest ones may hold
    too few vectors. A table of at most ``NEIGHBOURS`` times ``parts`` vectors is searched whole, so
    its result is exact.
    """
    rows = stored(usable(vectors, allow_zero=False), "search-vectors")
    ids = rows.select("vec_id").orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample)
    drawn = rows.join(F.broadcast(ids), "vec_id").orderBy("vec_id").select("vector").toArrow()
    if not drawn.num_rows:
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score")).limit(0)
    router = fit_router(matrix(drawn), parts or parts_for(rows.count()), recall)

    def route(visits: int):
        def run(batches):
            for batch in batches:
                table = pa.Table.from_batches([batch])
                if table.num_rows:
                    order = np.argsort(-router.chances(matrix(table)), axis=1, kind="stable")[:, :visits]
                    found = pa.ListArray.from_arrays(np.arange(0, order.size + 1, order.shape[1], dtype=np.int32), order.astype(np.int32).ravel())
                    yield from table.append_column("parts", found).to_batches()

        return run

    def routed(df: DataFrame, visits: int) -> DataFrame:
        schema = "vec_id long, vector array<double>, parts array<int>"
        return df.mapInArrow(route(visits), schema).select("vec_id", "vector", F.explode("parts").alias("part"))

    def search(points: pa.Table, asked: pa.Table) -> pa.Table:
        query_ids = asked.column("query_id").to_numpy()
        best = Best(np.full(len(query_ids), -np.inf), k)
        if points.num_rows and asked.num_rows:
            own, ids, wanted = matrix(points), points.column("vec_id").to_numpy(), matrix(asked)
            for start in range(0, len(wanted), 256):
                block = np.arange(start, min(start + 256, len(wanted)))
                rough = wanted[block] @ own.T
                rough[query_ids[block, None] == ids] = -np.inf
                kth = -np.partition(-rough, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
                for i, row in zip(block, rough, strict=True):
                    # Matrix products round differently by position: rank the few that matter term by term.
                    near = np.flatnonzero(row >= kth[i - start] - 1e-9 * (1 + abs(kth[i - start])) if np.isfinite(kth[i - start]) else row > -np.inf)
                    exact = (own[near] * wanted[i]).sum(axis=1)
                    best.add(np.array([i]), exact[None, :], ids[near])
        return best.table(query_ids, pa.float64())

    filed = stored(routed(rows, 1), "filed-vectors")
    sizes = {x["part"]: x["count"] for x in filed.groupBy("part").count().collect()}
    visits = router.visits
    # Parts may be empty, and a query may visit the smallest ones.
    held = sorted(sizes.get(part, 0) for part in range(router.weights.shape[1]))
    while visits < len(held) and sum(held[:visits]) <= k:
        visits += 1
    queries = routed(rows.where(is_query), visits).withColumnRenamed("vec_id", "query_id")
    found = search_cells(filed, queries, search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
