"""Near copies by SimHash fingerprints, joined exactly with vantage-point trees.

A fingerprint has 64 bits. Two that differ in at most three bits differ in at most one bit in one
of their halves, so there is a tree for each half. A node of a tree splits fingerprints by their
Hamming distance from a vantage point. By the triangle inequality only fingerprints about as far
from it as the node's radius can have partners on the other side, and only those visit both.

The upper part of a tree is fitted on a sample and deals all fingerprints out to shards. Each shard
grows the rest of the tree over its own fingerprints and looks up its visitors there, too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.components import connected_components
from blotter.llm.hot_keys import join_per_key
from blotter.llm.shingles import SLICE_BYTES, slices
from blotter.llm.storage import stored, task_count

#: Words in a shingle, and the seed of its hash.
WORDS, SEED = 3, 42
#: Fingerprints link if they differ in so many bits at most, so one of the halves in ``HALF_BITS``.
BITS = 3
HALF_BITS = BITS // 2
#: Fingerprints that the upper trees are fitted on; all are dealt out by them.
SAMPLE = 20_000
#: Fingerprints wanted in a shard. Beyond ``SAMPLE`` / 8 shards, shards grow with the table.
SHARD = 10_000
#: Points of a leaf, compared one by one with the leaf's queries, so many pairs at a time.
LEAF, PAIRS = 64, 1 << 20

_SPACE = re.compile(rb"[ \t-\r]")


def _hashes(words: list[bytes]) -> np.ndarray:
    """Hashes of the words' shingles; fewer words than a shingle has are one shingle."""
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    stops = np.cumsum([len(x) + 1 for x in words]) - 1
    starts, stops = np.append(0, stops[:-1] + 1).tolist(), stops[min(WORDS, len(words)) - 1 :].tolist()
    return np.array([digest(joined[a:b], SEED) for a, b in zip(starts, stops, strict=False)], np.uint64)


def _shingle_hashes(text: bytes) -> Iterator[np.ndarray]:
    """Hashes of all shingles of a text, repeats included, in pieces of bounded size."""
    start, words, short = 0, [], True
    while start < len(text):
        found = _SPACE.search(text, start + SLICE_BYTES)
        stop = found.start() if found else len(text)
        words += text[start:stop].lower().split()
        if len(words) >= WORDS:
            yield _hashes(words)
            words, short = words[1 - WORDS :], False
        start = stop
    if short and words:
        yield _hashes(words)


def _ones(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each of the 64 bits set, lowest bit first."""
    return np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)


def fingerprint(text: str | None) -> int:
    """SimHash of a text: a bit is set if over half of the shingle hashes have it. No words give 0."""
    n, ones = 0, np.zeros(64, np.int64)
    for hashes in _shingle_hashes((text or "").encode()):
        n, ones = n + len(hashes), ones + _ones(hashes)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, texts in slices(batch.column("text")):
            found = np.array([fingerprint(x) for x in texts.to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(start, len(texts)), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])


def _halves(fingerprints: np.ndarray, side: int) -> np.ndarray:
    return (fingerprints >> np.uint64(32 * side)).astype(np.uint32)


def _split(halves: np.ndarray) -> tuple[np.uint32, int] | None:
    """Vantage point and radius with few points near the border and a fair share on both sides."""
    best = None
    for vantage in np.unique(halves[:: max(1, len(halves) // 8)]):
        counts = np.bincount(np.bitwise_count(halves ^ vantage), minlength=33)
        inside = np.cumsum(counts)[:-1]
        near = np.convolve(counts, np.ones(2 * HALF_BITS))[HALF_BITS:][: len(inside)]
        cost = near + np.abs(2 * inside - len(halves)) / 2
        cost[(inside == 0) | (inside == len(halves))] = np.inf
        radius = int(cost.argmin())
        if np.isfinite(cost[radius]) and (best is None or cost[radius] < best[0]):
            best = cost[radius], vantage, radius
    return best and best[1:]


def _fitted(halves: np.ndarray, largest: int) -> tuple | None:
    """A tree over a sample: nested (vantage point, radius, inside, outside), None for a shard."""
    cut = _split(halves) if len(halves) > largest else None
    if cut is None:
        return None
    is_inside = np.bitwise_count(halves ^ cut[0]) <= cut[1]
    return *cut, _fitted(halves[is_inside], largest), _fitted(halves[~is_inside], largest)


def _leaves(tree: tuple | None) -> int:
    return 1 if tree is None else _leaves(tree[2]) + _leaves(tree[3])


def _routes(tree: tuple | None, halves: np.ndarray, rows: np.ndarray, at_home: np.ndarray, first: int) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """For each shard from number ``first`` on its rows, and which of them live there."""
    if tree is None:
        yield rows, at_home, first
        return
    vantage, radius, inside, outside = tree
    apart = np.bitwise_count(halves[rows] ^ vantage).astype(np.int64)
    near, far = apart - HALF_BITS <= radius, apart + HALF_BITS > radius
    yield from _routes(inside, halves, rows[near], (at_home & (apart <= radius))[near], first)
    yield from _routes(outside, halves, rows[far], (at_home & (apart > radius))[far], first + _leaves(inside))


def _dealt(trees: list[tuple | None]):
    """Each fingerprint once per tree in its own shard, and as a visitor in earlier shards near it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("fingerprint").to_numpy()
            for side, tree in enumerate(trees):
                routes = list(_routes(tree, _halves(own.view(np.uint64), side), np.arange(len(own)), np.ones(len(own), bool), 0))
                home = np.zeros(len(own), np.int64)
                for rows, at_home, shard in routes:
                    home[rows[at_home]] = shard
                for rows, at_home, shard in routes:
                    # A pair of two shards is found once, by its member of the later one.
                    rows, at_home = rows[home[rows] >= shard], at_home[home[rows] >= shard]
                    columns = [pa.array(np.full(len(rows), 2 * shard + side)), pa.array(own[rows]), pa.array(at_home)]
                    yield pa.RecordBatch.from_arrays(columns, ["shard", "fingerprint", "at_home"])

    return run


def _near_pairs(halves: np.ndarray, whole: np.ndarray, points: np.ndarray, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Linked pairs of a point and a query, found down the shard's own tree."""
    if not len(points) or not len(queries):
        return
    cut = _split(halves[points]) if len(points) > LEAF else None
    if cut is None:
        step = max(1, PAIRS // len(points))
        for i in range(0, len(queries), step):
            q = queries[i : i + step]
            x, y = np.nonzero(np.bitwise_count(whole[q][:, None] ^ whole[points][None, :]) <= BITS)
            yield q[x], points[y]
        return
    vantage, radius = cut
    of_points, of_queries = (np.bitwise_count(halves[x] ^ vantage).astype(np.int64) for x in (points, queries))
    yield from _near_pairs(halves, whole, points[of_points <= radius], queries[of_queries - HALF_BITS <= radius])
    yield from _near_pairs(halves, whole, points[of_points > radius], queries[of_queries + HALF_BITS > radius])


def _roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest member of each node's component once the pairs ``a``, ``b`` are linked, too."""
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        if (low == high).all():
            return root
        np.minimum.at(root, high, low)
        while (root != root[root]).any():
            root = root[root]


def _links_of_shard(table: pa.Table) -> pa.Table:
    """The components of a shard, as links to their first members instead of all pairs."""
    whole = table.column("fingerprint").to_numpy().view(np.uint64)
    side = table.column("shard")[0].as_py() % 2
    root, every = np.arange(len(whole)), np.arange(len(whole))
    for a, b in _near_pairs(_halves(whole, side), whole, np.flatnonzero(table.column("at_home").to_numpy()), every):
        root = _roots(root, a, b)
    linked = np.flatnonzero(root != every)
    return pa.table({"a": whole[linked].view(np.int64), "b": whole[root[linked]].view(np.int64)})


def near_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect all of the distinct ``fingerprint`` values within ``BITS`` bits."""
    n = fingerprints.count()
    sample = fingerprints.select("fingerprint").orderBy(F.xxhash64("fingerprint")).limit(SAMPLE).toArrow().column(0).to_numpy()
    largest = max(8, len(sample) * SHARD // max(n, 1))
    trees = [_fitted(_halves(sample.view(np.uint64), side), largest) for side in (0, 1)]
    shards = fingerprints.select("fingerprint").mapInArrow(_dealt(trees), "shard long, fingerprint long, at_home boolean")
    return shards.repartition(task_count(fingerprints), "shard").groupBy("shard").applyInArrow(_links_of_shard, "a long, b long")


def near_copies(docs: DataFrame) -> DataFrame:
    """Classes of documents whose fingerprints are linked by steps of at most three bits.

    ``docs`` has ``doc_id`` (long) and ``text``. Returns for each of its rows ``doc_id``,
    ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest ``doc_id`` of the
    class. Null, empty and wordless texts have fingerprint zero, which links like any other. Repeated
    rows stay; the same id with other texts counts as a further document. Rows without ``doc_id``
    link, but name no class. Extra columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = stored(texts.mapInArrow(_fingerprints, "doc_id long, fingerprint long"), "fingerprints")
    distinct = stored(found.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")), "fingerprints")
    classes = connected_components(near_fingerprints(distinct)).withColumnRenamed("node", "fingerprint")
    known = distinct.join(classes, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    names = known.groupBy("component").agg(F.min("first").alias("component_id"))
    per_fingerprint = stored(known.join(names, "component").select("fingerprint", "component_id", "n"), "fingerprint-classes")
    joined = join_per_key(found, per_fingerprint, "fingerprint", "n")
    return joined.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
