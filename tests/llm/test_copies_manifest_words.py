"""SimHash classes, Merkle proofs and spelling variants, against brute force on small made-up texts."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from blotter.llm import fingerprint_trees, merkle_manifest as manifest, spelling_variants as spelling
from blotter.llm.hot_keys import join_per_key


def _simhash(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(x, 42) for x in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _smallest_reachable(n: int, linked) -> list[int]:
    root = list(range(n))
    for i in range(n):
        for j in range(i):
            if linked(i, j):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


def test_classes_of_near_copies_match_brute_force(documents):
    draw = random.Random(1)
    texts: list[str | None] = [None, "", " \n ", "One", "one", "One two", "ÄRGER straße Ärger", "a b c", "A\tb\nc"]
    for _ in range(25):
        words = [f"w{draw.randrange(9999)}" for _ in range(draw.choice([5, 40, 300]))]
        for _ in range(5):
            words[draw.randrange(len(words))] = f"v{draw.randrange(9999)}"
            texts.append(" ".join(words))
    prints = [_simhash(x) for x in texts]
    root = _smallest_reachable(len(texts), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 3)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in fingerprint_trees.near_copies(documents(*texts)).collect()}
    assert found == {i: (f"{p:016x}", root[i]) for i, p in enumerate(prints)}
    assert len(set(root)) < len(set(prints))


def test_long_texts_have_the_same_fingerprint_in_pieces(monkeypatch):
    text = " ".join(f"w{i % 977}" for i in range(5000)) + "  \n "
    whole = fingerprint_trees.fingerprint(text)
    monkeypatch.setattr(fingerprint_trees, "SLICE_BYTES", 50)
    assert fingerprint_trees.fingerprint(text) == whole == _simhash(text)
    assert fingerprint_trees.fingerprint(" " * 300 + "Two" + " " * 300 + "words") == _simhash("two words")


def test_trees_find_all_close_fingerprints(spark, monkeypatch):
    monkeypatch.setattr(fingerprint_trees, "SHARD", 100)
    rng = np.random.default_rng(2)
    centres = rng.integers(0, 2**64, 300, dtype=np.uint64)
    made = [centres]
    for bits in range(1, 5):
        flips = np.zeros(len(centres), np.uint64)
        for _ in range(bits):
            flips |= np.uint64(1) << rng.integers(0, 64, len(centres), dtype=np.uint64)
        made.append(centres ^ flips)
    values = np.unique(np.concatenate(made))
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= 3
    want = np.arange(len(values))
    while True:
        following = np.where(near, want[None, :], len(values)).min(axis=1)
        if (following == want).all():
            break
        want = following
    frame = spark.createDataFrame([(int(x),) for x in values.view(np.int64)], "fingerprint long").repartition(5)
    place = {int(x): i for i, x in enumerate(values.view(np.int64))}
    root = np.arange(len(values))
    links = fingerprint_trees.near_fingerprints(frame).collect()
    assert all(near[place[r.a], place[r.b]] or want[place[r.a]] == want[place[r.b]] for r in links)
    root = fingerprint_trees._roots(root, np.array([place[r.a] for r in links]), np.array([place[r.b] for r in links]))
    assert (root == want).all()


def test_near_copies_of_repeated_rows_and_no_rows(spark, documents):
    docs = documents("some words that repeat", "some words that repeat", None)
    rows = docs.union(docs).union(spark.createDataFrame([(None, "some words that repeat", "x")], docs.schema))
    found = fingerprint_trees.near_copies(rows).select("doc_id", "component_id").collect()
    assert Counter(map(tuple, found)) == {(0, 0): 2, (1, 0): 2, (2, 2): 2, (None, 0): 1}
    assert fingerprint_trees.near_copies(docs.limit(0)).count() == 0


def test_hot_keys_are_joined_without_losing_rows(spark):
    rows = spark.range(3000).select(F.when(F.col("id") < 2000, -1).otherwise(F.col("id")).alias("key"), "id")
    per_key = rows.groupBy("key").agg(F.max("id").alias("last"), F.count("*").alias("n"))
    found = join_per_key(rows, per_key, "key", "n")
    assert found.count() == 3000 and found.where("key = -1 AND last = 1999").count() == 2000


def _h(*digests: str) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def _tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """Top digest, and each leaf's siblings on the way up."""
    proofs: list[list[str]] = [[] for _ in nodes]
    under = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for node in run:
                for leaf in under[node]:
                    proofs[leaf] += [nodes[x] for x in run if x != node]
        nodes, under = [_h(*(nodes[x] for x in run)) for run in runs], [sum((under[x] for x in run), []) for run in runs]
    return nodes[0], proofs


@pytest.mark.parametrize("height", [1, 8])
def test_manifest_matches_brute_force(spark, height):
    sizes = {None: 2, "": 1, "a": 40, "b": 10, "z": 1, "é": 4}
    rows = [(i * 7 % 101, s) for s, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame([(i, s, f"text {i}\n") for i, s in rows], "doc_id long, source string, top string")
    leaves = docs.select("*", manifest.digest_of(F.col("doc_id"), F.col("source"), F.col("top")).alias("leaf")).repartition(3)
    want, subroots, by_part = {}, [], {}
    for s in sizes:
        ids = sorted(i for i, part in rows if part == s)
        own = "-" if s is None else f"{len(s.encode())}:{s}"
        nodes = [_h(f"{len(str(i))}:{i}{own}{len(f'text {i}') + 1}:text {i}\n") for i in ids]
        top, proofs = _tree(nodes)
        subroots.append(top)
        by_part[s] = list(zip(ids, nodes, proofs, strict=True))
    root, upper = _tree(subroots)
    for (s, own), subroot, above in zip(by_part.items(), subroots, upper, strict=True):
        want |= {(i, s): (leaf, subroot, root, "".join(proof + above)) for i, leaf, proof in own}
    proved = manifest.merkle_manifest(leaves, height=height).withColumn("folded", manifest.folded(F.col("leaf"), F.col("proof"), F.col("turns")))
    found = proved.withColumn("wrong", manifest.folded(F.sha2(F.lit("x").cast("binary"), 256), F.col("proof"), F.col("turns"))).collect()
    assert {(r.doc_id, r.source): (r.leaf, r.subroot, r.root, r.proof) for r in found} == want and len(found) == len(rows)
    assert all(r.folded == root != r.wrong for r in found)


def test_manifest_of_one_row_repeated_rows_and_no_rows(spark):
    leaves = spark.createDataFrame([(1, "a", _h("x"))], "doc_id long, source string, leaf string")
    one = manifest.merkle_manifest(leaves).first()
    assert (one.subroot, one.root, one.proof, one.turns) == (one.leaf, one.leaf, "", "")
    twice = manifest.merkle_manifest(leaves.union(leaves)).collect()
    assert [r.root for r in twice] == [_h(one.leaf, one.leaf)] * 2 and sorted(r.turns for r in twice) == ["01", "10"]
    assert manifest.merkle_manifest(leaves.limit(0)).count() == 0


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("many", [1, 256])
def test_spelling_variants_match_brute_force(spark, monkeypatch, many):
    monkeypatch.setattr(spelling, "MANY", many)
    draw = random.Random(4)
    counts: dict[str, int] = {"aaaaaa": 900, "aaaaab": 100, "aaaabb": 20, "aaaaaaa": 7, "rarely": 4}
    for _ in range(60):
        word = "".join(draw.choice("abcdeé") for _ in range(draw.randrange(6, 10)))
        for _ in range(5):
            i, letter = draw.randrange(len(word)), draw.choice("abcdeé")
            word = draw.choice([word[:i] + letter + word[i + 1 :], word[:i] + letter + word[i:], word[:i] + word[i + 1 :] if len(word) > 6 else word])
            counts[word] = draw.choice([5, 30, 200, 1001])
    words = {w: n for w, n in counts.items() if n >= 5}
    near = {w: [x for x in words if _one_edit(w, x)] for w in words}
    form = {w: min(near[w], key=lambda x: (-words[x], x), default=None) for w in words}
    form = {w: f if f and words[f] >= 5 * words[w] else None for w, f in form.items()}

    def last(word: str) -> str:
        return last(form[word]) if form[word] else word

    rows = spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert {r.word: tuple(r)[1:] for r in rows} == {w: (form[w], last(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}
    assert any(form[w] and last(w) != form[w] for w in words)


def test_words_are_counted_and_lose_letters_by_document(spark, documents):
    texts = ["Colour COLOUR colours, naïve-colour short ÀÉÎõüÿ", None, "", *("colours theories " * 3 for _ in range(400))]
    want: Counter = Counter()
    for i, text in enumerate(texts):
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if c.isascii() else c for c in word)
            drawn = zlib.crc32(f"{i}:{word}".encode())
            if drawn % 199 == 0:
                word = word[: drawn % len(word)] + word[drawn % len(word) + 1 :]
            want[word] += len(word) >= 6
    found = {r.word: r.n for r in spelling.word_counts(documents(*texts), loss=199).collect()}
    assert found == +want and len(found) > 5
    assert spelling.spelling_variants(spelling.word_counts(documents(*texts).limit(0))).count() == 0
    assert spelling.word_counts(spark.createDataFrame([(None, "colour")] * 2, "doc_id long, text string"), 199).collect() == [("colour", 2)]
