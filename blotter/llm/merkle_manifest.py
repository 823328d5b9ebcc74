"""Merkle manifest of a dataset: a digest and a proof for every row, by time-forward processing.

Rows are the leaves of one tree per part of the dataset; the parts' top digests are the leaves of
the tree above them. Nodes are processed in the order of their labels. A priority queue delivers
the digests of children to their parent, whose label is larger. Afterwards the same nodes are
processed in reverse, and every parent hands its children the rest of their proof.

No tree has to fit anywhere: it is cut into blocks of neighbouring nodes. Between blocks, Spark's
sorted shuffle is the external queue, so a tree of any height takes one shuffle per ``LEVELS``
levels up and one down.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import partial
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.storage import stored, task_count

#: Children of a node.
ARITY = 3
#: Levels that are processed at a time; a block has up to ``ARITY`` ** ``LEVELS`` nodes.
LEVELS = 8
#: Rows handed on at a time.
BATCH = 8192

_NODE = "tree string, place long, total long, digest string"
_PROOF = "tree string, place long, top string, proof string, turns string"


def digest_of(*columns: Column) -> Column:
    """SHA-256 of values written as length in bytes, colon and value; nulls are a hyphen."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def folded(digest: Column, proof: Column, turns: Column) -> Column:
    """The top digest that follows from a leaf's digest and its proof.

    ``turns`` has two digits per level: how many of the proof's next digests come before the own
    one, and how many after it.
    """

    def step(state: Column, level: Column) -> Column:
        before = F.substring(turns, 2 * level + 1, 1).cast("int") * 64
        after = F.substring(turns, 2 * level + 2, 1).cast("int") * 64
        rest = state["rest"]
        whole = F.concat(F.substring(rest, 1, before), state["digest"], F.substring(rest, before + 1, after))
        return F.struct(F.sha2(whole.cast("binary"), 256).alias("digest"), F.substring(rest, before + after + 1, F.length(rest)).alias("rest"))

    levels = F.when(F.length(turns) > 0, F.sequence(F.lit(0), (F.length(turns) / 2 - 1).cast("int"))).otherwise(F.array().cast("array<int>"))
    return F.aggregate(levels, F.struct(digest.alias("digest"), proof.alias("rest")), step, lambda s: s["digest"])


def _processed(digests: list[str], total: int, levels: int) -> tuple[str, list[list[int]], list[str]]:
    """Send the digests of a block up to its top.

    Returns the top digest, the runs of siblings in the order of their parents, and the digests of
    all nodes, numbered in the order in which they were made.
    """
    height, left = 0, total
    while left > 1 and height < levels:
        height, left = height + 1, -(-left // ARITY)
    made, runs = list(digests), []
    # A message: its receiver's label (level and place), the sender's place and number.
    queue = [(1, i // ARITY, i, i) for i in range(len(digests))] if height else []
    heapq.heapify(queue)
    while queue:
        label, run = queue[0][:2], []
        while queue and queue[0][:2] == label:
            run.append(heapq.heappop(queue)[3])
        runs.append(run)
        made.append(sha256("".join(made[i] for i in run).encode()).hexdigest())
        if label[0] < height:
            heapq.heappush(queue, (label[0] + 1, label[1] // ARITY, label[1], len(made) - 1))
    return made[-1], runs, made


def _proofs(digests: list[str], total: int, levels: int, proof: str, turns: str) -> list[tuple[str, str]]:
    """Proof and turns of each node of a block; ``proof`` and ``turns`` lead from its top upwards."""
    _, runs, made = _processed(digests, total, levels)
    known = {len(made) - 1: (proof, turns)}
    for parent, run in zip(range(len(made) - 1, len(digests) - 1, -1), reversed(runs), strict=True):
        proof, turns = known.pop(parent)
        for i, node in enumerate(run):
            known[node] = "".join(made[x] for x in run if x != node) + proof, f"{i}{len(run) - i - 1}{turns}"
    return [known[i] for i in range(len(digests))]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _batches(rows: Iterator[tuple], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Arrow batches of text and number columns from rows."""
    types = [pa.int64() if x in ("place", "total") else pa.string() for x in names]
    waiting: list[tuple] = []

    def made() -> pa.RecordBatch:
        columns = zip(*waiting, strict=True) if waiting else [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types, strict=True)], names)

    for row in rows:
        waiting.append(row)
        if len(waiting) == BATCH:
            yield made()
            waiting.clear()
    yield made()


def _tops(batches: Iterator[pa.RecordBatch], levels: int) -> Iterator[pa.RecordBatch]:
    """One node for each block of sorted nodes."""

    def rows() -> Iterator[tuple]:
        for (tree, block), nodes in groupby(_rows(batches), lambda r: (r[0], r[1] // ARITY**levels)):
            nodes = list(nodes)
            yield tree, block, -(-nodes[0][2] // ARITY**levels), _processed([r[3] for r in nodes], nodes[0][2], levels)[0]

    return _batches(rows(), ["tree", "place", "total", "digest"])


def _handed_down(batches: Iterator[pa.RecordBatch], levels: int) -> Iterator[pa.RecordBatch]:
    """The proof of each node, from sorted blocks that begin with the proof of their top."""

    def rows() -> Iterator[tuple]:
        for (tree, _), nodes in groupby(_rows(batches), lambda r: r[:2]):
            top = next(nodes)
            nodes = list(nodes)
            for node, found in zip(nodes, _proofs([r[4] for r in nodes], nodes[0][3], levels, top[6], top[7]), strict=True):
                yield tree, node[2], top[5], *found

    return _batches(rows(), ["tree", "place", "top", "proof", "turns"])


def _climbed(nodes: DataFrame, height: int) -> list[DataFrame]:
    """The nodes, their blocks' tops, the tops of these, and so on up to one node per tree."""
    levels = [nodes]
    while not levels[-1].where("total > 1").isEmpty():
        block = F.floor(F.col("place") / ARITY**height)
        queue = levels[-1].select("tree", "place", "total", "digest").repartition(task_count(nodes), "tree", block)
        levels.append(stored(queue.sortWithinPartitions("tree", "place").mapInArrow(partial(_tops, levels=height), _NODE), "manifest-tops"))
    return levels


def _with_proofs(levels: list[DataFrame], tops: DataFrame, height: int) -> DataFrame:
    """Proofs of the lowest nodes, given those of the highest (``tops``)."""
    none = {x: F.lit(None).cast("string").alias(x) for x in ("digest", "top", "proof", "turns")}
    for nodes in reversed(levels[:-1]):
        queue = nodes.select("tree", F.floor(F.col("place") / ARITY**height).alias("block"), "place", "total", "digest", *[none[x] for x in ("top", "proof", "turns")])
        first = tops.select("tree", F.col("place").alias("block"), F.lit(-1).cast("long").alias("place"), F.lit(0).cast("long").alias("total"), none["digest"], "top", "proof", "turns")
        queue = queue.union(first).repartition(task_count(nodes), "tree", "block").sortWithinPartitions("tree", "block", "place")
        tops = stored(queue.mapInArrow(partial(_handed_down, levels=height), _PROOF), "manifest-proofs")
    return tops


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their ``place`` in the order within their ``tree``, and the tree's ``total``."""
    spread = rows.repartitionByRange(task_count(rows), "tree", *order).sortWithinPartitions("tree", *order)
    spread = stored(spread.withColumn("row", F.monotonically_increasing_id()), "manifest-order").withColumn("slice", F.shiftright("row", 33))
    counts = spread.groupBy("tree", "slice").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counts = counts.select(F.col("tree").alias("of"), F.col("slice").alias("at"), (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("total"))
    found = spread.join(counts, F.col("tree").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("at")))
    return stored(found.withColumn("place", F.col("row") + F.col("shift")).drop("of", "at", "slice", "row", "shift"), "manifest-leaves")


def merkle_manifest(leaves: DataFrame, part: str = "source", order: str = "doc_id", height: int = LEVELS) -> DataFrame:
    """``leaves`` with ``subroot``, ``root``, and for each leaf the ``proof`` that leads to the root.

    ``leaves`` has the digest of each row in ``leaf``, its part (text) and what to order the parts'
    rows by. Every ``ARITY`` nodes in a row have a parent, whose digest is that of theirs joined;
    what remains of a part is its subroot, and the subroots, ordered by part with null first, lead to
    the root the same way. ``proof`` holds the digests of all siblings on the way up, ``turns``
    where they stand (see :func:`folded`). ``height`` levels are processed at a time. Nulls in ``order`` come first; rows equal in it are ordered
    by digest, and repeated rows are leaves of their own. Further columns are kept. An empty table has
    an empty manifest.
    """
    rows = leaves.select(F.struct(*leaves.columns).alias("row_of"), F.col(part).cast("string").alias("tree"), F.col(order).alias("key"), F.col("leaf").alias("digest"))
    # Rows are told apart last, so that copies of one row are spread over tasks.
    levels = _climbed(_numbered(rows.withColumn("copy", F.monotonically_increasing_id()), "key", "digest", "copy"), height)
    parts = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("part"), "digest")
    upper = _climbed(_numbered(parts, "part"), height)
    top = upper[-1].select("tree", "place", F.col("digest").alias("top"), F.lit("").alias("proof"), F.lit("").alias("turns"))
    root = (top.select("top").first() or [None])[0]
    subroots = _with_proofs(upper, top, height).join(upper[0].select("place", "part", "digest"), "place")
    tops = subroots.select(F.col("part").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("digest").alias("top"), "proof", "turns")
    proofs = _with_proofs(levels, tops, height).withColumnRenamed("tree", "of").withColumnRenamed("place", "at")
    found = levels[0].join(proofs, F.col("tree").eqNullSafe(F.col("of")) & (F.col("place") == F.col("at")))
    return found.select("row_of.*", F.col("top").alias("subroot"), F.lit(root).cast("string").alias("root"), "proof", "turns")
