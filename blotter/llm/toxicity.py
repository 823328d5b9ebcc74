"""Toxicity: a linear-chain conditional random field tags toxic spans and scores whole texts.

Labels exist for documents only. Training tokens are labelled from them: a token of a toxic
document is toxic if the word, or a beginning of it, is common in toxic documents and (nearly)
absent from clean ones. The field then learns from beginnings of words, whole words and neighbouring tags.
Forward-backward marginals give the offending spans and, put through a calibrated logistic curve,
the score of the document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.samples import labelled_texts
from blotter.llm.shingles import Words, slices

#: Labelled texts of either class that the field is fitted on at most.
SAMPLE_PER_CLASS = 1000
#: Buckets of hashed token features.
FEATURES = 1 << 18
#: Bytes of a word's beginnings that are features of their own, besides the whole word.
PREFIXES = (3, 4, 5, 6)
#: A beginning marks a token as toxic if toxic documents hold it after this many different words,
#: as a share of their number (at least 4) ...
LEAST_TOXIC_SHARE = 0.04
#: ... and if at most this share of all its uses are in clean ones.
MOST_CLEAN_SHARE = 0.1

#: Tokens whose marginals are computed at a time while fitting.
PART = 1 << 17

_ROUNDS = 40


class Field(NamedTuple):
    """Weights of the field (toxic against clean) and of the curve from marginals to a score."""

    weights: np.ndarray
    moves: np.ndarray
    curve: np.ndarray


def _features(words: Words, places: np.ndarray | slice = slice(None)) -> np.ndarray:
    """Feature buckets of the words at ``places``, one column for each beginning and one for the whole word."""
    starts, stops = words.starts[places], words.stops[places]
    columns = [words.hashes(starts, starts + np.minimum(stops - starts, n)) + np.uint64(n) for n in PREFIXES]
    columns.append(words.hashes(starts, stops))
    return (np.stack(columns, 1) % np.uint64(FEATURES)).astype(np.int32)


def _chain(steps: np.ndarray) -> np.ndarray:
    """Running products of the 2x2 matrices ``steps`` applied to (1, 1), each scaled to sum 1.

    The chain is cut into pieces that advance side by side: first each piece's own product, then
    the states between pieces, then the states within them.
    """
    n = len(steps)
    width = max(1, int(np.sqrt(n)))
    pieces = -(-n // width)
    padded = np.tile(np.eye(2).ravel(), (pieces * width, 1))
    padded[:n] = steps.reshape(n, 4)
    # One contiguous row per step of all pieces and matrix cell.
    m = np.ascontiguousarray(padded.reshape(pieces, width, 4).transpose(1, 2, 0))
    a, b, c, d = (np.full(pieces, float(x)) for x in (1, 0, 0, 1))
    for m00, m01, m10, m11 in m:
        a, b, c, d = a * m00 + b * m10, a * m01 + b * m11, c * m00 + d * m10, c * m01 + d * m11
        scale = 1 / (a + b + c + d)
        a, b, c, d = a * scale, b * scale, c * scale, d * scale
    x, y, entry = 0.5, 0.5, np.empty((2, pieces))
    for i, (p, q, r, s) in enumerate(zip(a.tolist(), b.tolist(), c.tolist(), d.tolist(), strict=True)):
        entry[:, i] = x, y
        x, y = x * p + y * r, x * q + y * s
        x, y = x / (x + y), y / (x + y)
    x, y = entry
    states = np.empty((width, 2, pieces))
    for i, (m00, m01, m10, m11) in enumerate(m):
        x, y = x * m00 + y * m10, x * m01 + y * m11
        scale = 1 / (x + y)
        states[i, 0] = x = x * scale
        states[i, 1] = y = y * scale
    return states.transpose(2, 0, 1).reshape(-1, 2)[:n]


def marginals(scores: np.ndarray, moves: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward: chance that each token is toxic, and the expected moves between tags.

    ``scores`` are log-odds of single tokens, ``moves`` the 2x2 log-weights of neighbouring tags and
    ``first`` marks the first token of each text, which depends on no token before it.
    """
    if not len(scores):
        return np.zeros(0), np.zeros((2, 2))
    bound = np.clip(scores, -30, 30)
    token = np.stack([np.exp(-np.maximum(bound, 0)), np.exp(np.minimum(bound, 0))], 1)
    between = np.where(first[:, None, None], 1.0, np.exp(moves - moves.max()))
    ahead = _chain(between * token[:, None, :])
    back = np.ones((len(scores), 2))
    if len(scores) > 1:
        turned = (between[1:] * token[1:, None, :])[::-1].transpose(0, 2, 1)
        back[:-1] = _chain(turned)[::-1]
    both = ahead * back
    chance = both[:, 1] / both.sum(axis=1)
    pairs = ahead[:-1, :, None] * between[1:] * (token * back)[1:, None, :]
    pairs = pairs[~first[1:]]
    return chance, (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)


def _marginals_in_parts(scores: np.ndarray, moves: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """:func:`marginals` of many texts, about ``PART`` tokens at a time, which bounds memory."""
    starts = np.flatnonzero(first)
    cuts = np.searchsorted(starts, np.arange(0, len(scores), PART))
    cuts = np.unique(np.append(starts[cuts[cuts < len(starts)]], len(scores)))
    found = [marginals(scores[a:b], moves, first[a:b]) for a, b in pairwise(cuts)]
    return np.concatenate([x for x, _ in found] or [np.zeros(0)]), sum((x for _, x in found), np.zeros((2, 2)))


def _doc_views(chance: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Per text: a constant, the log-odds of its likeliest toxic token, and the log of the expected toxic tokens."""
    top, total = np.zeros(len(ends)), np.zeros(len(ends))
    filled = np.diff(ends, prepend=0) > 0
    if filled.any():
        starts = (ends - np.diff(ends, prepend=0))[filled]
        top[filled] = np.maximum.reduceat(chance, starts)
        total[filled] = np.add.reduceat(np.where(chance > 0.5, chance, 0), starts)
    top = np.clip(top, 1e-6, 1 - 1e-6)
    return np.stack([np.ones(len(ends)), np.log(top / (1 - top)), np.log1p(total)], 1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _starts(words: Words) -> np.ndarray:
    first = np.zeros(len(words.starts), bool)
    begin = np.append(0, words.ends[:-1])
    first[begin[begin < words.ends]] = True
    return first


def fit(texts: pa.Array, toxic: np.ndarray) -> Field:
    """Fit the field and its curve on labelled texts (``toxic`` 1 or 0)."""
    weights, moves = np.zeros(FEATURES), np.zeros((2, 2))
    words = Words(texts)
    _, example, word = np.unique(words.hashes(words.starts, words.stops), return_index=True, return_inverse=True)
    found = _features(words, example)
    counts = np.diff(words.ends, prepend=0)
    owner = np.repeat(np.arange(len(counts)), counts)
    least = max(4, LEAST_TOXIC_SHARE * toxic.sum())
    toxic_word = np.zeros(len(found), bool)
    before = np.append(0, word[:-1]).astype(np.int64)
    for column in found.T:
        # Uses after different words count, not documents: copies of a text show nothing new.
        bad, good = (np.bincount(np.unique((before * FEATURES + column[word])[toxic[owner] == x]) % FEATURES, minlength=FEATURES) for x in (1, 0))
        toxic_word |= ((bad >= least) & (good <= MOST_CLEAN_SHARE * (good + bad)))[column]
    tags = toxic_word[word] & (toxic[owner] == 1)
    first = _starts(words)
    inner = ~first[1:]
    moved = np.bincount(2 * tags[:-1][inner] + tags[1:][inner], minlength=4).reshape(2, 2)
    size = max(len(tags), 1)
    past, past_moves = np.full(FEATURES, 1e-12), np.full((2, 2), 1e-12)
    for _ in range(_ROUNDS):
        chance, expected = _marginals_in_parts((weights[found].sum(axis=1) - 4)[word], moves, first)
        missed = np.bincount(word, (tags - chance) / size, len(found))
        slope = np.bincount(found.ravel(), np.repeat(missed, found.shape[1]), FEATURES) - 1e-7 * weights
        slope_moves = (moved - expected) / size - 1e-7 * moves
        past += slope**2
        past_moves += slope_moves**2
        weights += 0.5 * slope / np.sqrt(past)
        moves += 0.1 * slope_moves / np.sqrt(past_moves)
    chance, _ = _marginals_in_parts((weights[found].sum(axis=1) - 4)[word], moves, first)
    views, curve = _doc_views(chance, words.ends), np.zeros(3)
    for _ in range(50):  # Newton steps of a logistic regression with a small ridge
        p = _sigmoid(views @ curve)
        bend = (views * (p * (1 - p))[:, None]).T @ views + 0.01 * np.eye(3)
        curve += np.linalg.solve(bend, views.T @ (toxic - p) - 0.01 * curve)
    return Field(weights.astype(np.float32), moves, curve)


def score_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """Score every row of ``docs`` (``doc_id`` long, ``text``) for toxicity, as ``labels.toxic`` marks it.

    Learns from at most ``per_class`` texts of either label; ``labels`` (``doc_id``, ``toxic``) rows
    with nulls are ignored. Returns ``doc_id``, ``score`` (0 to 1) and ``spans``, the offending
    parts as character offsets ``start`` and ``stop``. Null, empty and wordless texts score as
    texts without any toxic token. Without labels of both classes every score is the known share
    of toxic labels, or 0. Repeated rows are scored as often as they occur; extra columns are ignored.
    """
    sample = labelled_texts(docs, labels, "toxic", per_class)
    field = docs.sparkSession.sparkContext.broadcast(fit(sample.column("text").combine_chunks(), sample.column("label").to_numpy()) if sample.num_rows else Field(np.zeros(FEATURES, np.float32), np.zeros((2, 2)), np.array([-30.0, 0, 0])))
    span = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = field.value
        for batch in batches:
            for start, texts in slices(batch.column("text")):
                words = Words(texts)
                chance, _ = marginals(own.weights[_features(words)].sum(axis=1) - 4.0, own.moves, _starts(words))
                bad = np.flatnonzero(chance >= 0.5)
                # Neighbouring toxic words form one span; offsets count characters, not bytes.
                text = np.searchsorted(words.ends, bad, "right")
                new = np.ones(len(bad), bool)
                new[1:] = (np.diff(bad) > 1) | (np.diff(text) > 0)
                last = np.append(new[1:], True)[: len(bad)]
                chars = np.append(0, np.cumsum((words.text & 0xC0) != 0x80))
                base = chars[np.append(0, words.text_ends[:-1])][text]
                parts = pa.StructArray.from_arrays(
                    [pa.array((chars[words.starts[bad]] - base)[new], pa.int32()), pa.array((chars[words.stops[bad]] - base)[last], pa.int32())], ["start", "stop"]
                )
                offsets = np.append(0, np.cumsum(np.bincount(text[new], minlength=len(texts))))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(start, len(texts)),
                        pa.array(_sigmoid(_doc_views(chance, words.ends) @ own.curve)),
                        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), parts).cast(span),
                    ],
                    ["doc_id", "score", "spans"],
                )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, score double, spans array<struct<start:int,stop:int>>")
