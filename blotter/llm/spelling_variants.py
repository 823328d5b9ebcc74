"""Spelling variants of words, found by PartEnum signatures of their letters.

A word is a set of letters, each with its occurrence number, so ``noon`` is {n1, o1, o2, n2}. One
replaced letter changes two elements of the set, one inserted or deleted letter changes one. The
domain of elements is cut into cells. Leaving out every choice of as many cells as elements may
differ, a pair of variants agrees on the rest for at least one choice. A signature is a hash of the
choice and the rest; words that share one are compared letter by letter.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import cache
from itertools import combinations, count

import numpy as np
import pyarrow as pa
import pyarrow.compute
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.shingles import mix
from blotter.llm.storage import stored, task_count

#: Shortest word in letters, and the least number of its occurrences.
LEAST_LETTERS, LEAST_COUNT = 6, 5
#: A form occurs at least so many times as often as its variant.
RATIO = 5
#: One letter in about so many words is lost, as a reader or scanner loses letters.
LOSS = 199
#: Cells for words of equal length, of which two are left out, and of neighbouring lengths, of which one is.
REPLACED, INSERTED = (5, 2), (3, 1)
#: Words with a common signature from which on it is told apart by halves of the words, too.
MANY = 8
#: Distinct words that a task counts before it hands them on.
COUNTED = 1_000_000

_WORDS = re.compile("[a-zÀ-ÿ]{%d,}" % LEAST_LETTERS)


def _counts(loss: int):
    """Words and their numbers, added up within the task; ``loss`` as in :func:`word_counts`."""

    def made(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                # Bytes are lower-cased from A to Z only.
                found = Counter(_WORDS.findall(text.as_buffer().to_pybytes().lower().decode()))
                start = None if doc_id is None or not loss else zlib.crc32(b"%d:" % doc_id)
                for word, n in found.items():
                    if start is not None:
                        drawn = zlib.crc32(word.encode(), start)
                        if drawn % loss == 0:
                            word = word[: drawn % len(word)] + word[drawn % len(word) + 1 :]
                            if len(word) < LEAST_LETTERS:
                                continue
                    counts[word] += n
                if len(counts) > COUNTED:
                    yield made(counts)
                    counts.clear()
        yield made(counts)

    return run


def word_counts(docs: DataFrame, loss: int = 0) -> DataFrame:
    """``word`` and its number of occurrences ``n`` in all texts, for words of ``LEAST_LETTERS`` or more.

    Words are whole runs of Latin letters, A-Z in lower case. With ``loss``, one word in about so
    many loses a letter, drawn by ``doc_id`` and word; rows without ``doc_id`` lose none.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("text IS NOT NULL")
    return texts.mapInArrow(_counts(loss), "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


@cache
def _element(letter: str, number: int) -> int:
    return xxhash.xxh64_intdigest(f"{letter}{number}")


def _cell_sums(words: list[str]) -> dict[int, np.ndarray]:
    """For either number of cells, the sum of each word's elements in each cell."""
    found = {cells: np.zeros((len(words), cells), np.uint64) for cells, _ in (REPLACED, INSERTED)}
    elements = [[_element(x, word.count(x, 0, i)) for i, x in enumerate(word)] for word in words]
    row = np.repeat(np.arange(len(words)), [len(x) for x in elements])
    element = np.array([x for own in elements for x in own], np.uint64)
    for cells, sums in found.items():
        np.add.at(sums, (row, (element % np.uint64(cells)).astype(int)), element)
    return found


def _signatures(sums: np.ndarray, left_out: int, sizes: np.ndarray) -> np.ndarray:
    """Signatures of words among words of up to ``sizes`` letters, one column per choice of cells."""
    choices = list(combinations(range(sums.shape[1]), left_out))
    rest = np.stack([np.delete(sums, choice, axis=1).sum(axis=1, dtype=np.uint64) for choice in choices], 1)
    return mix(rest + mix(sizes.astype(np.uint64)[:, None] * np.uint64(len(choices)) + np.arange(len(choices), dtype=np.uint64)))


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word's signatures; ``role`` 0 is compared with 0, and 1 (the longer word) with 2."""
    for batch in batches:
        words = batch.column("word")
        sums, sizes = _cell_sums(words.to_pylist()), pa.compute.utf8_length(words).to_numpy()
        for role, (cells, left_out) in enumerate((REPLACED, INSERTED, INSERTED)):
            found = _signatures(sums[cells], left_out, sizes + (role == 2))
            repeated = words.take(pa.array(np.repeat(np.arange(len(words)), found.shape[1])))
            columns = [pa.array(found.ravel().view(np.int64)), pa.array(np.full(len(repeated), role, np.int8)), repeated]
            yield pa.RecordBatch.from_arrays(columns, ["signature", "role", "word"])


def _half_keys(signature: Column, word: Column, shorter: Column) -> Column:
    """Two keys, by the first and the last letters; one edit leaves one of the halves as it is."""
    half = F.floor(shorter / 2).cast("int")
    return F.array(F.xxhash64(signature, F.lit(0), F.substring(word, F.lit(1), half)), F.xxhash64(signature, F.lit(1), F.right(word, shorter - half)))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs (``word``, ``near``) of distinct words one edit apart, in both directions.

    An edit inserts, deletes or replaces one letter.
    """
    tasks = task_count(words)
    signed = stored(words.select("word").repartition(tasks).mapInArrow(_signed, "signature long, role byte, word string"), "word-signatures")
    shared = signed.groupBy("signature").agg((F.count("*") > MANY).alias("crowded"), F.count("*").alias("n")).where("n > 1").drop("n")
    shorter = F.length("word") - F.when(F.col("role") == 1, 1).otherwise(0)
    keys = F.when(F.col("crowded"), _half_keys(F.col("signature"), F.col("word"), shorter)).otherwise(F.array("signature"))
    keyed = signed.join(shared, "signature").select(F.explode(keys).alias("key"), "role", "word")
    left = keyed.where("role < 2").select("key", F.col("role").alias("own"), F.col("word").alias("near"))
    meets = ((F.col("own") == 0) & (F.col("role") == 0) & (F.col("near") < F.col("word"))) | ((F.col("own") == 1) & (F.col("role") == 2))
    pairs = left.join(keyed, "key").where(meets & (F.levenshtein("near", "word", 1) == 1)).select("word", "near").distinct()
    return pairs.select(F.explode(F.array(F.struct("word", "near"), F.struct(F.col("near").alias("word"), F.col("word").alias("near")))).alias("pair")).select("pair.*")


def _with_roots(words: DataFrame) -> DataFrame:
    """``words`` (``word``, ``form``) with the last form that the forms lead to; each round doubles the steps."""
    roots = words.select("word", F.coalesce("form", "word").alias("root"))
    for i in count():
        roots = stored(roots, "word-roots")
        further = roots.where("word != root").select(F.col("word").alias("root"), F.col("root").alias("next"))
        if i and roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(counts: DataFrame, least_count: int = LEAST_COUNT, ratio: int = RATIO) -> DataFrame:
    """Each word of ``counts`` (``word``, ``n``) that occurs ``least_count`` times, with its usual form.

    ``form`` is the most frequent of the words one edit away (of equals the first in code-point
    order) if it occurs at least ``ratio`` times as often, else null; ``form_n`` is its number.
    ``root`` follows forms to the last, and is the word itself if it has none. ``n_near`` counts the
    words one edit away. Words are distinct and not null; an empty table gives an empty result.
    """
    words = stored(counts.where(F.col("n") >= least_count).select("word", "n"), "words")
    near = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    has_form = -F.col("best.n") >= ratio * F.col("n")
    found = words.join(best, "word", "left").select(
        "word", F.when(has_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(has_form, -F.col("best.n")).alias("form_n"),
    )
    found = stored(found, "word-forms")
    return found.join(_with_roots(found), "word").select("word", "form", "root", "n", "n_near", "form_n")
