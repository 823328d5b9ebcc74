"""Text quality by co-training: two classifiers, one of the text, one of its metadata, teach each other.

Every text takes part. In each round both views take one Newton step of a logistic regression on
the labelled texts and on those that the other view is certain of. Spark sums the steps over all
texts, so only sums reach the driver. The two views' log-odds are calibrated on the labelled texts
and combined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.shingles import Words, mix, slices
from blotter.llm.storage import stored

#: Rounds of exchange, and steps that fit the combination of both views.
ROUNDS, COMBINING = 12, 6
#: Certainty from which a view teaches the other.
CERTAIN = 0.95
#: Features of a text, and buckets of hashed metadata values.
TEXT_FEATURES, BUCKETS = 10, 64

_FEATURES = "doc_id long, written array<double>, described array<int>"


def text_features(texts: pa.Array) -> np.ndarray:
    """How a text is written: letter case, punctuation, digits, word lengths and repetition."""
    words = Words(texts)
    counts, stops = np.diff(words.ends, prepend=0), words.text_ends
    chars = np.maximum(np.diff(stops, prepend=0) - 1, 1)

    def share(mark: np.ndarray, ends: np.ndarray, of: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(mark))[ends], prepend=0) / of

    text = np.append(words.text, 32)
    letter = ((text | 32) >= 97) & ((text | 32) <= 122) | (text >= 128)
    digit = (text >= 48) & (text <= 57)
    upper = (text >= 65) & (text <= 90)
    ends = np.minimum(stops, len(text))
    hashes, owner = words.hashes(words.starts, words.stops), np.repeat(np.arange(len(counts)), counts)
    many = np.maximum(counts, 1)
    _, at = np.unique(hashes + mix(owner.astype(np.uint64), 1), return_index=True)
    first = np.zeros(len(hashes), bool)
    first[at] = True
    same = np.append(False, hashes[1:] == hashes[:-1])[: len(hashes)]
    return np.stack(
        [
            np.ones(len(counts)),
            share(upper, ends, chars),
            share(~letter & ~digit & (text > 32), ends, chars),
            share(digit, ends, chars),
            share(text == 10, ends, chars) * 10,
            np.log1p(counts) / 5,
            share(words.stops - words.starts, words.ends, many) / 10,
            share(first, words.ends, many),
            share(same, words.ends, many),
            counts == 0,
        ],
        axis=1,
    )


def metadata_buckets(batch: pa.RecordBatch, columns: list[str]) -> np.ndarray:
    """One bucket for each metadata value of each row; numbers count by their order of magnitude."""
    found = np.zeros((batch.num_rows, len(columns)), np.int32)
    for i, name in enumerate(columns):
        for row, x in enumerate(batch.column(name).to_pylist()):
            value = f"{i}:{int(np.log2(abs(x) + 1))}" if isinstance(x, int | float) and np.isfinite(x) else f"{i}:{x}"
            found[row, i] = crc32(value.encode()) % BUCKETS
    return found


def _features(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[pa.RecordBatch]:
    """Both views of each text, small enough to be read again in every round."""
    for batch in batches:
        for start, texts in slices(batch.column("text")):
            rows = batch.slice(start, len(texts))
            views = [text_features(texts), metadata_buckets(rows, columns)]
            lists = [pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1]), pa.array(x.ravel())) for x in views]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *lists], ["doc_id", "written", "described"])


def _views(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The two feature matrices of a batch, each with a constant in its first column."""
    described = np.zeros((batch.num_rows, 1 + BUCKETS))
    described[:, 0] = 1
    buckets = batch.column("described")
    np.add.at(described, (np.repeat(np.arange(batch.num_rows), buckets.value_lengths().to_numpy()), 1 + buckets.flatten().to_numpy()), 1)
    return batch.column("written").flatten().to_numpy().reshape(-1, TEXT_FEATURES), described


def _chance(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def _slopes(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Number of rows, gradient and curvature of a logistic regression, as one array."""
    p = _chance(x @ weights)
    # The least curvature keeps a step short where new labels contradict a certain view.
    bend = (x * np.maximum(p * (1 - p), 0.05)[:, None]).T @ x
    return np.concatenate([[len(x)], x.T @ (y - p), bend.ravel()])


def _exchange(batch: pa.RecordBatch, weights: list[np.ndarray]) -> np.ndarray:
    """For each view: sums over labelled texts of both classes, then over texts that the other view labels."""
    views, label = _views(batch), batch.column("label").to_numpy()
    odds = [x @ w for x, w in zip(views, weights, strict=True)]
    sums = []
    for i, (x, own) in enumerate(zip(views, weights, strict=True)):
        taught = np.where(np.abs(odds[1 - i]) > np.log(CERTAIN / (1 - CERTAIN)), odds[1 - i] > 0, -1)
        for rows in ((label == 0), (label == 1), (label < 0) & (taught == 0), (label < 0) & (taught == 1)):
            y = np.where(label < 0, taught, label)[rows]
            sums.append(_slopes(x[rows], y, own))
    return np.concatenate(sums)


def _combined(batch: pa.RecordBatch, weights: list[np.ndarray]) -> np.ndarray:
    """Per row: a constant and the log-odds of both views."""
    return np.stack([np.ones(batch.num_rows), *(np.clip(x @ w, -30, 30) for x, w in zip(_views(batch), weights, strict=False))], axis=1)


def _calibration(batch: pa.RecordBatch, weights: list[np.ndarray]) -> np.ndarray:
    label = batch.column("label").to_numpy()
    known = label >= 0
    return _slopes(_combined(batch, weights)[known], label[known], weights[2])


def _total(rows: DataFrame, sums: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """Sum of ``sums`` over all batches, added up by Spark cell by cell."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(sums, batches))
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["cell", "value"])

    cells = rows.mapInArrow(run, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    return cells.column("value").to_numpy()[np.argsort(cells.column("cell").to_numpy())]


def _step(sums: np.ndarray, weights: np.ndarray, ridge: float) -> np.ndarray:
    """The weights after one Newton step."""
    n = len(weights)
    return weights + np.linalg.solve(sums[1 + n :].reshape(n, n) + ridge * np.eye(n), sums[1 : 1 + n] - ridge * weights)


def co_train(rows: DataFrame) -> list[np.ndarray]:
    """Weights of the text view, of the metadata view and of their combination.

    ``rows`` are features with ``label`` 1, 0 or -1 (unlabelled). However many texts a view
    labels, each class of them weighs at most as much as the labelled texts of that class.
    """
    weights = [np.zeros(TEXT_FEATURES), np.zeros(1 + BUCKETS), np.array([0.0, 0.5, 0.5])]
    for _ in range(ROUNDS):
        total = _total(rows, partial(_exchange, weights=weights[:2]))
        if not len(total):
            return weights
        cut = 4 * (1 + TEXT_FEATURES + TEXT_FEATURES**2)
        for i, sums in enumerate((total[:cut].reshape(4, -1), total[cut:].reshape(4, -1))):
            known, taught = sums[:2], sums[2:]
            share = np.minimum(1, known[:, 0] / np.maximum(taught[:, 0], 1))
            weights[i] = _step(known.sum(axis=0) + share @ taught, weights[i], 1.0)
    for _ in range(COMBINING):
        weights[2] = _step(_total(rows, partial(_calibration, weights=weights)), weights[2], 0.1)
    return weights


def score_quality(docs: DataFrame, labels: DataFrame, metadata: list[str]) -> DataFrame:
    """The chance that each row of ``docs`` (``doc_id``, ``text``, ``metadata`` columns) is of good quality.

    ``labels`` has ``doc_id`` and ``quality`` (1 or 0); rows with other values are ignored, and a
    document with both labels counts as unlabelled. Returns ``doc_id`` and ``score``. Null and
    empty texts are scored as texts without words; null metadata is a value of its own. Without
    labels every score is 0.5. Repeated rows are scored alike; extra columns are ignored.
    """
    known = labels.where(F.col("quality").isin(0, 1)).groupBy(F.col("doc_id").cast("long").alias("of"))
    known = known.agg(F.min("quality").cast("int").alias("least"), F.max("quality").cast("int").alias("most"))
    label = F.when(F.col("least") == F.col("most"), F.col("least")).otherwise(-1)
    # Metadata gets names of its own, which no column of the labels can clash with.
    names = [f"metadata_{i}" for i in range(len(metadata))]
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), *(F.col(c).alias(x) for c, x in zip(metadata, names, strict=True)))
    # Labels are joined to the features, so texts are not shuffled.
    views = texts.mapInArrow(partial(_features, columns=names), _FEATURES)
    rows = stored(views.join(known, F.col("doc_id") == F.col("of"), "left").select("doc_id", label.alias("label"), "written", "described"), "quality-features")
    weights = co_train(rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(_chance(_combined(batch, weights) @ weights[2]))], ["doc_id", "score"])

    return rows.mapInArrow(run, "doc_id long, score double")
