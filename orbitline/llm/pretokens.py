"""Cutting texts into pre-tokens and tokenizing each distinct one once.

No tokenizer used here joins characters across the gap before a word: a piece
never holds a blank after another character.  A text may therefore be cut
before such blanks, each part tokenized alone, and the parts put together
again.  Most words recur, so a task tokenizes only the distinct pre-tokens it
has not met yet and looks the others up.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np

from .batches import MIX_A, mixed

#: A task forgets its table of pre-tokens when it holds this many.
MAX_KNOWN = 1_000_000
_SLOT_BITS = 21
_COEFFICIENTS = np.random.default_rng(7).integers(1, 1 << 63, 4096, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BLANK = ord(" ")
#: Lead bytes under which Unicode keeps white space beyond ASCII.
_SPACE_LEADS = [0xC2, 0xE1, 0xE2, 0xE3]


def cuts_before_words(data: np.ndarray) -> np.ndarray:
    """True where a blank is followed by a character that is no white space.

    Blanks before ``<`` are left alone, as a special token may begin there and
    ends the run of white space before it.
    """
    solid = np.ones(256, bool)
    solid[[*range(9, 14), *range(28, 33), ord("<"), *_SPACE_LEADS]] = False
    cut = np.zeros(len(data), bool)
    cut[:-1] = (data[:-1] == _BLANK) & solid[data[1:]]
    return cut


def cuts_after_words(data: np.ndarray) -> np.ndarray:
    """True at the first blank after any other character."""
    cut = np.zeros(len(data), bool)
    cut[1:] = (data[1:] == _BLANK) & (data[:-1] != _BLANK)
    return cut


class KnownPretokens:
    """What a tokenizer made of each distinct pre-token met so far.

    ``cuts`` says where pre-tokens begin; ``encode`` turns a list of them into
    a list of id lists.  Pre-tokens are told apart by a 64-bit hash with random
    coefficients, found in one of two slots of a table of fixed size.  One that
    finds both taken is tokenized whenever it comes up.
    """

    def __init__(self, cuts: Callable[[np.ndarray], np.ndarray], encode: Callable[[list[bytes]], list]):
        self.cuts, self.encode = cuts, encode
        self.forget()

    def forget(self) -> None:
        self.hashes = np.zeros(1 << _SLOT_BITS, np.uint64)
        self.numbers = np.full(1 << _SLOT_BITS, -1, np.int32)
        self.lengths = np.empty(0, np.int64)
        self.starts = np.empty(0, np.int64)
        self.ids = np.empty(0, np.uint32)

    def look_up(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of every pre-token of all texts, and how many each text has (none if empty)."""
        if len(self.lengths) > MAX_KNOWN:
            self.forget()
        if not len(data):
            return np.empty(0, np.int64), np.zeros(len(offsets) - 1, np.int64)
        first = self.cuts(data)
        first[offsets[:-1][offsets[:-1] < len(data)]] = True
        begins = np.flatnonzero(first)
        ends = np.append(begins[1:], len(data))
        place = np.arange(len(data)) - np.repeat(begins, ends - begins)
        factor = _COEFFICIENTS[place & 4095]
        if place.max() > 4095:
            factor = factor + (place >> 12).astype(np.uint64) * MIX_A
        hashed = np.add.reduceat((data.astype(np.uint64) + np.uint64(1)) * factor, begins)
        return self._numbers(data, begins, ends, hashed), np.diff(np.searchsorted(begins, offsets))

    def _numbers(self, data, begins, ends, hashed) -> np.ndarray:
        spread = mixed(hashed)
        slots = [(spread >> np.uint64(64 - _SLOT_BITS)).astype(np.int64),
                 (spread & np.uint64((1 << _SLOT_BITS) - 1)).astype(np.int64)]
        found = np.where(self.hashes[slots[0]] == hashed, self.numbers[slots[0]], -1).astype(np.int64)
        open_ = np.flatnonzero(found < 0)
        second = slots[1][open_]
        found[open_] = np.where(self.hashes[second] == hashed[open_], self.numbers[second], -1)
        open_ = open_[found[open_] < 0]
        if len(open_):
            _, at, inverse = np.unique(hashed[open_], return_index=True, return_inverse=True)
            new = open_[at]
            found[open_] = len(self.lengths) + inverse
            for slot in slots:  # the second pass sets only what found its first slot taken
                free = new[self.numbers[slot[new]] < 0]
                self.numbers[slot[free]], self.hashes[slot[free]] = found[free], hashed[free]
                new = new[self.hashes[slot[new]] != hashed[new]]
            self._learn(data, begins[open_[at]], ends[open_[at]])
        return found

    def _learn(self, data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> None:
        whole = data.tobytes()
        made = self.encode([whole[a:b] for a, b in zip(begins.tolist(), ends.tolist())])
        lengths = np.fromiter(map(len, made), np.int64, len(made))
        flat = np.fromiter(chain.from_iterable(made), np.uint32, int(lengths.sum()))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, flat])
