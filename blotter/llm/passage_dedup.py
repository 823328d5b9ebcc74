"""Removal of passages that repeat across documents, wherever in a text they begin and end.

Texts are compared as sequences of words, so line ends do not matter. Minimum hashes of the words
mark the same places in every copy of a passage. Around places that occur more than once, all word
shingles are compared, which gives each repeat's exact words. Texts that an earlier document holds
whole are known by one hash and need no such comparison. The first occurrence stays, in order of
``doc_id`` and position; the others are cut out of their documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.shingles import WORDS, Words, mix, slices

#: A line is a copy as a whole if so many hundredths of its shingles repeat earlier ones. Every line
#: that has this Jaccard similarity with an earlier line is.
PERCENT = 80
#: Shorter repeats (in words) are headings, greetings and the like, and stay.
LEAST_WORDS = 20
#: Words compared on each side of a marked place; more than lie between the marks of an edited copy.
REACH = 40

#: Stands for all words of a text in place of a word's number.
WHOLE = 2**32 - 1

_STEPS = np.random.default_rng(13).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# What differs between the rows of a text stands side by side: the value and the lower half of the
# place. The rest repeats from row to row, so shuffled rows compress to about 14 bytes.
_ROWS = "doc_id long, value long, place long, again boolean"


def _sequences(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each place on; the last ``n - 1`` are not whole."""
    rolled = np.zeros(len(words), np.uint64)
    for i in range(n):
        rolled[: max(0, len(words) - i)] += words[i:] * _STEPS[i]
    return mix(rolled, n)


def _rows(values: np.ndarray, places: np.ndarray, ends: np.ndarray, batch: pa.RecordBatch, both: bool) -> pa.RecordBatch:
    """Values with document and place: the text's checksum in the upper half, the word's number in the lower.

    ``again`` marks values that the same text has before, with ``both`` also their first place. Only
    the first place keeps the value, so a text adds one row to a common value.
    """
    owner = np.searchsorted(ends, places, "right")
    number = places - np.append(0, ends)[owner]
    values = values[places]
    _, first, which, counts = np.unique(mix(values + mix(owner.astype(np.uint64))), return_index=True, return_inverse=True, return_counts=True)
    later = np.ones(len(places), bool)
    later[first] = False
    texts, ids = batch.column("version").to_numpy()[owner], batch.column("doc_id").to_numpy()[owner]
    places = texts << 32 | number
    values = np.where(later, mix(places.astype(np.uint64) + mix(ids.astype(np.uint64)), 3), values)
    again = counts[which] > 1 if both else later
    return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(values.view(np.int64)), pa.array(places), pa.array(again)], ["doc_id", "value", "place", "again"])


def _whole(batch: pa.RecordBatch, values: np.ndarray | None = None) -> pa.RecordBatch:
    """One row for all words of each text, with its value; without values, rows that repeat for certain."""
    ids, places = batch.column("doc_id").to_numpy(), batch.column("version").to_numpy() << 32 | WHOLE
    again = np.full(len(ids), values is None)
    if values is None:
        values = mix(places.astype(np.uint64) + mix(ids.astype(np.uint64)), 3)
    return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(values.view(np.int64)), pa.array(places), pa.array(again)], ["doc_id", "value", "place", "again"])


def _marks(least_words: int):
    """Places with the least hash of a window; equal runs of ``least_words`` - 1 words share at least one.

    Texts of ``least_words`` or more also give a hash of all they hold.
    """
    size = max(1, min(9, least_words // 2))
    window = least_words - size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in slices(batch.column("text")):
                found = Words(texts)
                values = _sequences(found.hashes(found.starts, found.stops), size)
                if len(values) < window:
                    continue
                first = np.arange(len(values) - window + 1)
                left = found.ends[np.searchsorted(found.ends, first, "right")] - first
                first = first[left >= least_words - 1]
                least = np.lib.stride_tricks.sliding_window_view(values, window)[first].argmin(axis=1)
                own = batch.slice(start, len(texts))
                yield _rows(values, np.unique(first + least), found.ends, own, both=True)
                counts = np.diff(found.ends, prepend=0)
                long = counts >= least_words
                begin, end = found.starts[(found.ends - counts)[long]], found.stops[found.ends[long] - 1]
                yield _whole(own.filter(pa.array(long)), mix(found.hashes(begin, end), 5))

    return run


def _shingles_near(batches: Iterator[pa.RecordBatch], text_at: int) -> Iterator[pa.RecordBatch]:
    """All shingles within reach of the marked places of each text, which is the field ``text_at`` of the row."""
    for batch in batches:
        batch = batch.filter(batch.column("marks").is_valid())
        columns = [batch.column("id"), batch.column("version"), batch.column("row").flatten()[text_at], batch.column("marks")]
        batch = pa.RecordBatch.from_arrays(columns, ["doc_id", "version", "text", "marks"])
        lengths = batch.column("marks").value_lengths().to_numpy()
        copies = np.zeros(len(batch), bool)
        copies[np.repeat(np.arange(len(batch)), lengths)[batch.column("marks").flatten().to_numpy() == WHOLE]] = True
        yield _whole(batch.filter(pa.array(copies)))
        batch = batch.filter(pa.array(~copies))
        for start, texts in slices(batch.column("text")):
            own = batch.slice(start, len(texts))
            found = Words(texts)
            values = _sequences(found.hashes(found.starts, found.stops), WORDS)
            begins = np.append(0, found.ends[:-1])
            marks = own.column("marks")
            at = marks.flatten().to_numpy() + np.repeat(begins, marks.value_lengths().to_numpy())
            owner = np.searchsorted(found.ends, at, "right")
            change = np.zeros(len(values) + 1, np.int64)
            np.add.at(change, np.maximum(at - REACH, begins[owner]), 1)
            np.add.at(change, np.maximum(np.minimum(at + REACH, found.ends[owner] - WORDS + 1), begins[owner]), -1)
            yield _rows(values, np.flatnonzero(np.cumsum(change[:-1]) > 0), found.ends, own, both=False)


def _runs(flags: np.ndarray) -> np.ndarray:
    """Start and stop of each run of true flags."""
    return np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8))).reshape(-1, 2)


def _repeats(shingles: np.ndarray, n_words: int, lines: np.ndarray, percent: int, least_words: int) -> np.ndarray:
    """Start and stop, in words, of the repeats of a text.

    ``shingles`` are the places of repeated shingles, ``lines`` the first word of each line. A few
    other words between two repeated runs count as an edit and belong to the repeat if they are few
    against the shorter run. At least one run has to be long.
    """
    again = np.zeros(n_words, bool)
    again[shingles] = True
    same = np.convolve(again, np.ones(WORDS, int))[:n_words] > 0
    runs = _runs(same)
    sizes = runs[:, 1] - runs[:, 0]
    gaps = runs[1:, 0] - runs[:-1, 1]
    apart = 100 * gaps > (100 - percent) * np.minimum(sizes[1:], sizes[:-1])
    first = np.flatnonzero(np.append(True, apart))
    last = np.append(first[1:], len(runs)) - 1
    whole = np.maximum.reduceat(sizes, first) >= least_words - 1
    cut = np.zeros(n_words, bool)
    for start, stop in zip(runs[first[whole], 0], runs[last[whole], 1], strict=True):
        cut[start:stop] = stop - start >= least_words
    long = runs[sizes >= least_words - 1]
    for start, stop in zip(lines, np.append(lines[1:], n_words), strict=True):
        if stop - start >= least_words and 100 * again[start : stop - WORDS + 1].sum() >= percent * (stop - start - WORDS + 1):
            if (np.minimum(long[:, 1], stop) - np.maximum(long[:, 0], start) >= least_words - 1).any():
                cut[start:stop] = True
    return _runs(cut)


def _cut(text: bytes, shingles: np.ndarray, percent: int, least_words: int) -> tuple[bytes, list[dict]]:
    """A text without its repeats, and where they were, in characters."""
    found = Words(pa.array([text], pa.binary()))
    starts, stops = found.starts, found.stops
    if WHOLE in shingles:
        shingles = np.arange(len(starts) - WORDS + 1)
    breaks = np.cumsum(np.frombuffer(text, np.uint8) == 0x0A)
    line = breaks[starts]
    kept, places, done, chars = [], [], 0, 0
    for a, b in _repeats(shingles, len(starts), np.flatnonzero(np.diff(line, prepend=-1)), percent, least_words):
        start, stop = starts[a], starts[b] if b < len(starts) else len(text)
        # One of the two gaps around the repeat stays: the one with a line end, if any.
        if a and (b == len(starts) or (line[b] > line[b - 1] and line[a] == line[a - 1])):
            start, stop = stops[a - 1], stops[b - 1]
        kept.append(text[done:start])
        before = chars + len(kept[-1].decode())
        chars = before + len(text[start:stop].decode())
        places.append({"start": before, "stop": chars})
        done = stop
    return b"".join([*kept, text[done:]]), places


def _without_repeats(names: list[str], percent: int, least_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = dict(zip(names, batch.column("row").flatten(), strict=False))
            texts, repeats = row["text"].cast(pa.binary()).to_pylist(), batch.column("repeats")
            places: list[list[dict]] = [[] for _ in texts]
            for i in np.flatnonzero(repeats.is_valid().to_numpy(zero_copy_only=False)):
                texts[i], places[i] = _cut(texts[i], repeats[int(i)].values.to_numpy(), percent, least_words)
            made = {
                "text": pa.array(texts, pa.binary()).cast(row["text"].type),
                "cut_passages": pa.array(places, pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()}))),
            }
            yield pa.RecordBatch.from_arrays([made[x] if x in made else row[x] for x in names], names)

    return run


def _by_text(rows: DataFrame, name: str) -> DataFrame:
    """The word numbers of ``rows``, gathered per text."""
    version = F.shiftrightunsigned("place", 32).alias("version")
    return rows.groupBy("doc_id", version).agg(F.collect_set(F.col("place").bitwiseAND(F.lit(WHOLE))).alias(name))


def without_repeated_passages(docs: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) with its columns, repeats cut out of ``text``, and ``cut_passages``.

    A repeat is a run of ``least_words`` (at least 6) or more words that stands earlier, in a
    document with a smaller ``doc_id`` or before it in the same text, edits of a few words included.
    ``cut_passages`` has the ``start`` and ``stop`` of each cut in characters of the text before.
    Texts without repeats stay as they are, null texts and rows without ``doc_id`` too. A text that
    consists of repeats only becomes empty. Repeated rows count once.
    """
    version = F.crc32(F.col("text").cast("binary"))
    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), version.alias("version"))
    same = Window.partitionBy("value")
    marks = texts.mapInArrow(_marks(least_words), _ROWS).withColumns({"n": F.count("*").over(same), "first": F.min("doc_id").over(same)})
    is_whole = F.col("place").bitwiseAND(F.lit(WHOLE)) == WHOLE
    marks = marks.where(F.when(is_whole, F.col("doc_id") > F.col("first")).otherwise((F.col("n") > 1) | F.col("again")))
    # Both joins have the same left side, so the texts are shuffled once.
    docs = docs.drop("cut_passages")
    keyed = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").cast("long").alias("id"), version.alias("version"))

    def with_places(rows: DataFrame, name: str) -> DataFrame:
        found = _by_text(rows, name).toDF("of", "of_version", name)
        return keyed.join(found, (F.col("id") == F.col("of")) & (F.col("version") == F.col("of_version")), "left")

    near = with_places(marks, "marks").mapInArrow(partial(_shingles_near, text_at=docs.columns.index("text")), _ROWS)
    again = near.withColumn("first", F.min("doc_id").over(same)).where("doc_id > first OR again")
    made = docs.withColumn("cut_passages", F.lit(None).cast("array<struct<start:int,stop:int>>"))
    return with_places(again, "repeats").mapInArrow(_without_repeats(made.columns, percent, least_words), made.schema)


def repeated_passages(docs: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS) -> DataFrame:
    """The passages that :func:`without_repeated_passages` cuts: ``doc_id``, ``start`` and ``stop`` in characters."""
    return without_repeated_passages(docs, percent, least_words).select("doc_id", F.explode("cut_passages").alias("cut")).select("doc_id", "cut.*").distinct()
