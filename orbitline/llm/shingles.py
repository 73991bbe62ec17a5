"""Hashed word shingles of many texts at once."""

from __future__ import annotations

import numpy as np

from .batches import MIX_A, mixed

_COEFFICIENTS = np.random.default_rng(11).integers(1, 1 << 63, 4096, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of all texts, and the text that it belongs to.

    Words are runs of bytes other than ASCII white space; A-Z count as a-z.
    """
    solid = (data != 32) & ((data < 9) | (data > 13))
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = solid[edges]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    lower = data + np.where((data >= 65) & (data <= 90), 32, 0).astype(np.uint8)
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    factor = _COEFFICIENTS[place & 4095]
    if place.max() > 4095:
        factor = factor + (place >> 12).astype(np.uint64) * MIX_A
    values = np.where(solid[starts[0]:], lower[starts[0]:].astype(np.uint64) + np.uint64(1), np.uint64(0)) * factor
    return mixed(np.add.reduceat(values, starts - starts[0])), np.searchsorted(offsets, starts, side="right") - 1


def distinct_shingles(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles, ascending, back to back, and how many each text has.

    A text with fewer than ``words`` words has one shingle of all of them, a
    text without words none.
    """
    hashes, owner = word_hashes(data, offsets)
    n_words = np.bincount(owner, minlength=len(offsets) - 1)
    first = np.cumsum(n_words) - n_words
    place = np.arange(len(owner)) - first[owner]
    starts = np.flatnonzero((place == 0) | (place + words <= n_words[owner]))
    made = np.zeros(len(starts), np.uint64)
    for i in range(words):
        inside = place[starts] + i < n_words[owner[starts]]
        word = hashes[np.minimum(starts + i, len(hashes) - 1)] if len(hashes) else made
        made += np.where(inside, word | np.uint64(1), np.uint64(0)) * _COEFFICIENTS[i]
    made, owner = mixed(made), owner[starts]
    order = np.lexsort([made, owner])
    made, owner = made[order], owner[order]
    new = np.ones(len(made), bool)
    new[1:] = (made[1:] != made[:-1]) | (owner[1:] != owner[:-1])
    return made[new], np.bincount(owner[new], minlength=len(offsets) - 1)
