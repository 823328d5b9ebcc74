"""PartEnum signatures: similar sets of about equal size are certain to share one.

Sets are grouped in size bands. In a band, two sets of at least the wanted similarity differ in
at most ``k`` elements. The domain of elements is cut into ``parts`` first-level parts of
``cells`` cells each. By the pigeonhole principle at least one part holds at most ``drop`` of the
differences, so the set restricted to some choice of ``cells - drop`` cells of that part is equal
on both sides. A signature is a hash of one such restriction.

An empty restriction says nothing about a set. ``spare`` further parts make up for the parts that
a set leaves partly empty; a set with more such parts is marked as frail, and only then are its
empty restrictions compared, too.
"""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

import numpy as np

from blotter.llm.shingles import mix


#: Lowest of the 48 bits of a signature that count.
EMPTY = np.uint64(1 << 16)


class Layout(NamedTuple):
    parts: int
    cells: int
    drop: int
    spare: int


def band_starts(percent: int, most: int) -> np.ndarray:
    """Smallest set size of each band, up to past ``most``; similar sets lie at most one band apart."""
    starts = [1]
    while starts[-1] <= most:
        starts.append(starts[-1] * 100 // percent + 1)
    return np.array(starts + [starts[-1] * 100 // percent + 1])


def layout(percent: int, largest: int) -> Layout:
    """How to cut the domain for sets of up to ``largest`` elements.

    Small sets drop more cells per part, so that restrictions keep at least about six elements and
    texts that share only a passage rarely meet.
    """
    k = 2 * largest * (100 - percent) // (100 + percent)
    if k <= 2:
        return Layout(1, k + 5 if k else 1, k, 0)
    if largest < 100:
        return Layout(k // 3 + 2, 6, 2, 1)
    if largest < 1000:
        return Layout(k // 2 + 2 + k // 30, 3, 1, 1 + k // 30)
    return Layout(k + 5 + k // 14, 1, 0, 4 + k // 14)


def signatures(elements: np.ndarray, ends: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Signatures of each set, the set's index, and whether the set is frail there.

    ``elements`` holds the sets' distinct hashes one set after the other, ``ends`` where each ends.
    Only the upper 48 bits of a signature count; ``EMPTY`` is set where it stands for an empty restriction.
    """
    sizes = np.diff(ends, prepend=0)
    filled = np.flatnonzero(sizes)
    if not len(filled):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, bool)
    starts = band_starts(percent, int(sizes.max()))
    bands = np.searchsorted(starts, sizes, "right") - 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(elements, 3))])
    found = []
    for band in np.unique(np.concatenate([bands[filled], bands[filled] + 1])):
        cut = layout(percent, int(starts[band + 1]) - 1 if band + 1 < len(starts) else int(starts[-1]))
        for own in np.array_split(filled[np.isin(bands[filled], (band, band - 1))], 1):
            if not len(own):
                continue
            total = cut.parts * cut.cells
            at = np.repeat(ends[own] - sizes[own] - np.cumsum(sizes[own]) + sizes[own], sizes[own]) + np.arange(sizes[own].sum())
            cell = ((elements[at] >> np.uint64(32)) * np.uint64(total)) >> np.uint64(32)
            counts = np.bincount(np.repeat(np.arange(len(own)) * total, sizes[own]) + cell.astype(np.int64), minlength=len(own) * total)
            upto = np.repeat(ends[own] - sizes[own], total) + (counts.reshape(len(own), total).cumsum(axis=1)).ravel()
            held = (sums[upto] - sums[upto - counts]).reshape(-1, cut.cells)
            counts = counts.reshape(-1, cut.cells)
            values, empty = [], []
            for dropped in combinations(range(cut.cells), cut.drop):
                kept = [c for c in range(cut.cells) if c not in dropped]
                values.append(held[:, kept].sum(axis=1, dtype=np.uint64))
                empty.append(counts[:, kept].sum(axis=1) == 0)
            values, empty = np.stack(values, 1), np.stack(empty, 1)
            frail = empty.any(axis=1).reshape(len(own), cut.parts).sum(axis=1) > cut.spare
            place = mix(np.arange(cut.parts * values.shape[1], dtype=np.uint64) + np.uint64(int(band) << 40), 4)
            values = mix(values.reshape(len(own), -1) + place, 5) & ~EMPTY | empty.reshape(len(own), -1) * EMPTY
            found.append((values.ravel(), np.repeat(own, values.shape[1]), np.repeat(frail, values.shape[1])))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))
