"""Sets of word shingles of many texts at once, as arrays of 64-bit hashes.

Words are runs of bytes other than space, tab, newline, vertical tab, form feed and carriage
return, with A-Z in lower case. A text with at least one word and fewer than ``WORDS`` has its
whole word sequence as its only shingle. Two different shingles share a hash with a chance of
about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute

#: Words in a shingle.
WORDS = 5
#: Bytes of text hashed at a time; bounds the memory of a task (about 60 bytes per byte of text).
SLICE_BYTES = 4_000_000

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BASE = 0x9E3779B97F4A7C15
_STEPS = np.random.default_rng(7).integers(1, 2**63, WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that every bit of the result depends on every input bit."""
    x = x + np.uint64((seed * 0xD1B54A32D192ED03 + _BASE) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(256, dtype=np.uint64), 1)
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


_VALUE = _byte_values()
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers[0], _powers[1]


def slices(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Cut an array of texts into runs of about ``SLICE_BYTES`` (one longer text stays whole)."""
    ends = np.cumsum(pa.compute.fill_null(pa.compute.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
        yield start, texts.slice(start, stop - start)
        start = stop


class Words:
    """The words of many texts: byte positions in the joined ``text``, and hashes of any part of them."""

    def __init__(self, texts: pa.Array):
        own = [x or b"" for x in texts.cast(pa.binary()).to_pylist()]
        self.text = np.frombuffer(b" ".join(own), np.uint8)
        self.text_ends = np.cumsum([len(x) + 1 for x in own])
        space = np.concatenate([[True], _SPACE[self.text], [True]])
        edges = np.flatnonzero(space[1:] != space[:-1])
        self.starts, self.stops = edges[::2], edges[1::2]
        #: For each text the end of its words.
        self.ends = np.searchsorted(self.starts, self.text_ends)
        up, self._down = _powers_to(len(self.text) + 1)
        self._sums = np.zeros(len(self.text) + 1, np.uint64)
        np.cumsum(_VALUE[self.text] * up[: len(self.text)], out=self._sums[1:])

    def hashes(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Hash of the bytes from each start to its stop, the same wherever they stand."""
        return mix((self._sums[stops] - self._sums[starts]) * self._down[starts])


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted within the text, and the end of each text's run."""
    found = Words(texts)
    words, ends = found.hashes(found.starts, found.stops), found.ends
    counts = np.diff(ends, prepend=0)
    rolled = np.zeros(len(words), np.uint64)
    for i, step in enumerate(_STEPS):
        rolled[: len(words) - i] += words[i:] * step
    made = np.where(counts >= WORDS, counts - WORDS + 1, np.minimum(counts, 1))
    first = np.repeat(ends - counts, made)
    at = first + np.arange(len(first)) - np.repeat(np.cumsum(made) - made, made)
    hashes = rolled[at]
    begin = np.cumsum(made) - made
    for i in np.flatnonzero((counts > 0) & (counts < WORDS)):
        own = words[ends[i] - counts[i] : ends[i]]
        hashes[begin[i]] = (own * _STEPS[: len(own)]).sum(dtype=np.uint64) + np.uint64(len(own))
    hashes = mix(hashes, 2)
    for start, stop in zip(begin, begin + made, strict=True):
        hashes[start:stop].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[begin[made > 0]] = True
    kept = np.concatenate([[0], np.cumsum(new)])
    return hashes[new], kept[begin + made]


def sums_between(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum modulo 2**64 of each run of ``values``, runs given by their ends."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    return np.diff(sums[ends], prepend=np.uint64(0))
