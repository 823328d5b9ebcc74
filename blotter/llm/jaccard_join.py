"""Join of documents whose sets of word shingles are similar, by PartEnum signatures.

The join keeps what matters for removing near copies: the connected classes of linked documents.
No pair with the wanted similarity between two different classes is missed; pairs inside a class
are not listed.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.components import connected_components
from blotter.llm.part_enum import EMPTY, signatures
from blotter.llm.shingles import mix, shingle_sets, slices, sums_between
from blotter.llm.storage import stored, task_count

#: Documents are linked from this Jaccard similarity on, in hundredths.
PERCENT = 80
#: Text per signature bucket; a bucket is grouped in the memory of one task.
BUCKET_CHARS = 16_000_000
#: Members of a signature group compared in one piece; larger groups are cut into pairs of blocks.
BLOCK = 4096
#: Least bits of a parity sketch, which bounds the difference of two sets from below.
SKETCH_BITS = 512

_NO_IDS = np.zeros(0, np.int64)


def _packed(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)], names)


def _sketches(elements: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """One bit per hash slot, set where an odd number of the set's elements fall in the slot.

    There are about as many slots as elements, always a power of two, so that a sketch can be
    folded to the length of a shorter one.
    """
    found = []
    slots, start = mix(elements, 6), 0
    for stop in ends:
        bits = max(SKETCH_BITS, 1 << int(stop - start).bit_length())
        odd = np.bincount((slots[start:stop] % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
        found.append(np.packbits(odd.astype(bool)).tobytes())
        start = stop
    return found


def _folded(sketches: list[bytes]) -> np.ndarray:
    """Sketches as rows of 64-bit words, all folded to the shortest length."""
    least = min(map(len, sketches))
    rows = [x if len(x) == least else np.bitwise_xor.reduce(np.frombuffer(x, np.uint8).reshape(-1, least)).tobytes() for x in sketches]
    return np.frombuffer(b"".join(rows), np.uint64).reshape(len(rows), -1)


def _short(values: np.ndarray) -> bytes:
    """The upper six bytes of each signature."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()


def _long(packed: bytes) -> np.ndarray:
    whole = np.zeros((len(packed) // 6, 8), np.uint8)
    whole[:, 2:] = np.frombuffer(packed, np.uint8).reshape(-1, 6)
    return whole.view("<u8").ravel()


def _signature_rows(buckets: int, percent: int):
    """Signatures of a batch of texts, packed into one row per bucket, and a row of set sizes and sketches."""
    names, types = ["bucket", "ids", "owners", "values", "frail"], [pa.int32(), *[pa.binary()] * 4]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in slices(batch.column("text")):
                ids = batch.column("doc_id").slice(start, len(texts)).to_numpy()
                elements, ends = shingle_sets(texts)
                values, owners, frail = signatures(elements, ends, percent)
                bucket = (values >> np.uint64(33)) % np.uint64(buckets)
                order = np.argsort(bucket, kind="stable")
                cuts = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
                rows = [(int(ids[0]) % buckets, ids.tobytes(), np.diff(ends, prepend=0).tobytes(), pickle.dumps(_sketches(elements, ends)), None)]
                for i in np.flatnonzero(np.diff(cuts)):
                    own = order[cuts[i] : cuts[i + 1]]
                    used, at = np.unique(owners[own], return_inverse=True)
                    rows.append((int(i), ids[used].tobytes(), at.astype(np.uint16 if len(used) <= 1 << 16 else np.uint32).tobytes(), _short(values[own]), np.packbits(frail[own]).tobytes()))
                yield _packed(rows, names, types)

    return run, "bucket int, ids binary, owners binary, values binary, frail binary"


def _groups_of_bucket(table: pa.Table) -> pa.Table:
    """Documents that share a signature, and the sizes and sketches that came along."""
    docs, sizes, sketches, ids, values, frail = [], [], [], [_NO_IDS], [np.zeros(0, np.uint64)], [np.zeros(0, bool)]
    for own, owner, value, weak in zip(*(table.column(c).to_pylist() for c in ("ids", "owners", "values", "frail")), strict=True):
        own = np.frombuffer(own, np.int64)
        if weak is None:
            docs.append(own)
            sizes.append(np.frombuffer(owner, np.int64))
            sketches += pickle.loads(value)
        else:
            values.append(_long(value))
            ids.append(own[np.frombuffer(owner, np.uint16 if len(owner) == 2 * len(values[-1]) else np.uint32)])
            frail.append(np.unpackbits(np.frombuffer(weak, np.uint8), count=len(ids[-1])).astype(bool))
    ids, values, frail = np.concatenate(ids), np.concatenate(values), np.concatenate(frail)
    order = np.argsort(values, kind="stable")
    run = np.cumsum(np.diff(values[order], prepend=values[order[:1]]) != 0)
    many = np.bincount(run)[run] > 1 if len(run) else np.zeros(0, bool)
    order, run = order[many], run[many]
    order = order[np.lexsort((ids[order], run))]
    ids, empty, frail = ids[order], (values[order] & EMPTY).astype(bool), frail[order]
    ends = np.flatnonzero(np.diff(run, append=-1)) + 1
    counts = np.diff(ends, prepend=0)
    # Groups of the same members are one; a group of empty restrictions is told apart by its lowest bit.
    name = sums_between(mix(ids.astype(np.uint64) * np.uint64(2) + (empty & frail), 7), ends) & ~np.uint64(1)
    name |= empty[ends - 1].astype(np.uint64)
    _, first = np.unique(name, return_index=True)
    kept = np.repeat(np.isin(np.arange(len(ends)), first), counts)
    name = np.repeat(name, counts)[kept].view(np.int64)
    docs = np.concatenate([_NO_IDS, *docs])
    return pa.table(
        {
            "doc": np.concatenate([docs, ids[kept]]),
            "size": pa.array(np.concatenate([_NO_IDS, *sizes, np.zeros(len(name), np.int64)]), mask=np.arange(len(docs) + len(name)) >= len(docs)),
            "sketch": pa.array(sketches + [None] * len(name), pa.binary()),
            "group": pa.array(np.concatenate([docs, name]), mask=np.arange(len(docs) + len(name)) < len(docs)),
            "frail": np.concatenate([np.zeros(len(docs), bool), frail[kept]]),
        }
    )


def _runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables that hold whole runs of rows with equal keys, from batches sorted by them."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        if not table.num_rows:
            continue
        last = np.logical_and.reduce([table.column(k).to_numpy() == table.column(k)[-1].as_py() for k in keys])
        cut = int(np.argmax(last))
        if cut:
            yield table.slice(0, cut)
        rest = table.slice(cut)
    if rest is not None and rest.num_rows:
        yield rest


def _plausible_pairs(percent: int, every: bool):
    """Pairs of a group that may be similar: by set size, by sketch, and of different classes.

    Two sets differ in at least as many elements as their sketches in bits. ``every``: all such
    pairs; else one for each document that is in any.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = ["group", "low", "high"]
        for table in _runs(batches, keys):
            group, low, high = (table.column(k).to_numpy() for k in keys)
            ids, size, known = (table.column(k).to_numpy() for k in ("doc", "size", "component"))
            frail, own = table.column("frail").to_numpy(), table.column("own").to_numpy()
            sketches = table.column("sketch").to_pylist()
            new = np.diff(group, prepend=group[0]) != 0
            ends = np.append(np.flatnonzero(new | (np.diff(low, prepend=low[0]) != 0) | (np.diff(high, prepend=high[0]) != 0)), len(ids))
            left, right = [_NO_IDS], [_NO_IDS]
            for start, stop in zip(np.append(0, ends[:-1]), ends, strict=True):
                sketch = _folded(sketches[start:stop])
                for i in range(start, stop, 256):
                    a, b = np.arange(i, min(i + 256, stop))[:, None], np.arange(start, stop)[None, :]
                    ok = (ids[b] < ids[a] if every else ids[b] != ids[a]) & (known[b] != known[a])
                    ok &= 100 * np.minimum(size[a], size[b]) >= percent * np.maximum(size[a], size[b])
                    if low[start] != high[start]:
                        ok &= own[a] != own[b]
                    if group[start] & 1:
                        ok &= frail[a] | frail[b]
                    x, y = np.nonzero(ok)
                    x, y = x + i, y + start
                    apart = np.bitwise_count(sketch[x - start] ^ sketch[y - start]).sum(axis=1, dtype=np.int64)
                    ok = apart * (100 + percent) <= (size[x] + size[y]) * (100 - percent)
                    x, y = x[ok], y[ok]
                    if not every:
                        x, first = np.unique(x, return_index=True)
                        y = y[first]
                    left.append(np.minimum(ids[x], ids[y]))
                    right.append(np.maximum(ids[x], ids[y]))
            pairs = np.unique(np.stack([np.concatenate(left), np.concatenate(right)], 1), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return run


def _verified(percent: int):
    """Keep the pairs whose whole shingle sets have the wanted Jaccard similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in slices(batch.column("text_a")):
                rows = batch.slice(start, len(texts))
                own, ends = shingle_sets(texts)
                other, stops = shingle_sets(rows.column("text_b"))
                linked = []
                for i in range(len(texts)):
                    x, y = own[ends[i - 1] if i else 0 : ends[i]], other[stops[i - 1] if i else 0 : stops[i]]
                    both = len(np.intersect1d(x, y, assume_unique=True))
                    linked.append(100 * both >= percent * (len(x) + len(y) - both))
                yield rows.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return run


def _links(texts: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Pairs of documents that are similar by their whole texts."""
    for side in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}")), side)
    return pairs.mapInArrow(_verified(percent), "a long, b long")


def _candidates(groups: DataFrame, sets: DataFrame, percent: int, every: bool) -> DataFrame:
    """Plausible pairs within the signature groups; large groups are compared block by block."""
    large = groups.groupBy("group").count().where(F.col("count") > BLOCK)
    blocks = F.coalesce(F.ceil(F.col("count") / BLOCK), F.lit(1))
    rows = (
        groups.join(large, "group", "left")
        .withColumn("own", F.pmod(F.xxhash64("doc"), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        .select("group", "doc", "frail", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
        .join(sets, "doc")
    )
    keys = ["group", "low", "high"]
    return (
        rows.repartition(task_count(groups), *keys)
        .sortWithinPartitions(*keys, "doc")
        .mapInArrow(_plausible_pairs(percent, every), "a long, b long")
        .distinct()
    )


def similar_documents(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Classes of documents linked by shingle sets of Jaccard similarity ``percent`` / 100 or more.

    ``docs`` has ``doc_id`` (long) and ``text``. Returns one row per distinct ``doc_id``: its
    ``n_shingles`` and ``component_id``, the smallest ``doc_id`` reachable over links, itself
    included. Null or wordless texts have empty sets and link with nothing. Rows without ``doc_id``
    are left out. An id that occurs with several texts links through each of them and has the size
    of its largest set. Extra columns are ignored.

    Equal texts are joined first, so a hot text costs one row. Signatures find groups of texts
    that may be similar. In each group every text is compared with its first plausible partner;
    then only texts of groups that still span several classes are compared with all plausible
    partners of other classes.
    """
    texts = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    keys = stored(texts.select("doc_id", F.xxhash64("text").alias("h1"), F.xxhash64(F.lit(1), "text").alias("h2"), F.length("text").alias("chars")), "text-keys")
    firsts = keys.groupBy("h1", "h2").agg(F.min("doc_id").alias("first"), F.max("chars").alias("chars"))
    chars = firsts.agg(F.sum("chars")).first()[0] or 0
    buckets = max(task_count(docs), int(chars // BUCKET_CHARS) + 1)
    heads = firsts.select(F.col("first").alias("doc_id")).distinct().hint("shuffle_hash")
    run, schema = _signature_rows(buckets, percent)
    found = stored(
        texts.join(heads, "doc_id").mapInArrow(run, schema).groupBy("bucket")
        .applyInArrow(_groups_of_bucket, "doc long, size long, sketch binary, group long, frail boolean"),
        "signature-groups",
    )
    sets = found.where("group IS NULL").groupBy("doc").agg(F.max("size").alias("size"), F.max_by("sketch", "size").alias("sketch"))
    groups = stored(found.where("group IS NOT NULL").groupBy("group", "doc").agg(F.max("frail").alias("frail")), "signature-groups")

    pairs = stored(_candidates(groups, sets.withColumn("component", F.col("doc")), percent, every=False), "plausible-pairs")
    # Every document with a plausible partner is in these pairs, so later steps need no other texts.
    wanted = pairs.select("a").union(pairs.select("b")).distinct().hint("shuffle_hash")
    texts = stored(texts.join(wanted, F.col("doc_id") == F.col("a")).select("doc_id", "text"), "plausible-texts")
    links = stored(_links(texts, pairs, percent), "similar-pairs")
    classes = connected_components(links)
    known = sets.join(classes.withColumnRenamed("node", "doc"), "doc", "left").withColumn("component", F.coalesce("component", "doc"))
    split = (
        groups.join(known.select("doc", "component"), "doc").groupBy("group")
        .agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("group")
    )
    rest = _candidates(groups.join(split, "group", "left_semi"), known, percent, every=True)
    more = stored(_links(texts, rest.join(pairs, ["a", "b"], "left_anti"), percent), "similar-pairs")
    if not more.isEmpty():
        classes = connected_components(classes.toDF("a", "b").union(more))
    members = keys.join(firsts, ["h1", "h2"]).select("doc_id", "first")
    return (
        members.join(sets.select(F.col("doc").alias("first"), F.col("size")), "first", "left")
        .join(classes.select(F.col("node").alias("first"), "component"), "first", "left")
        .groupBy("doc_id")
        .agg(
            F.max(F.coalesce("size", F.lit(0))).alias("n_shingles"),
            F.min(F.when(F.col("size") > 0, F.coalesce("component", "first")).otherwise(F.col("doc_id"))).alias("component_id"),
        )
    )
