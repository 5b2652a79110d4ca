"""A compressed full-text index over sequences of words: an FM-index on a wavelet matrix.

The index answers how a word extends a match to the left (backward search) from rank counts over the
text's Burrows-Wheeler transform. The transform lies in a wavelet matrix, one plane of packed bits for
each bit of a word's number, with a running count for every 64 bits. Suffixes are ordered by their
first `window` words, which is enough for matches up to that length. All searches run in step, as
NumPy arrays.
"""

from __future__ import annotations

import numpy as np


def _ranked(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """The order of pairs, as dense numbers."""
    return np.unique(high * (int(low.max(initial=0)) + 1) + low, return_inverse=True)[1]


def _ahead(ranks: np.ndarray, step: int) -> np.ndarray:
    """The values that many places further on; 0 past the end."""
    return np.concatenate([ranks[step:], np.zeros(min(step, len(ranks)), ranks.dtype)])


class FMIndex:
    """Index of a text of word numbers from 1 up, with 0 between separate passages."""

    def __init__(self, text: np.ndarray, window: int):
        self.window = window
        # Ranks of the first 1, 2, 4, ... words, joined to those of window - 1 and window words.
        powers = {1: text}
        while 2 * max(powers) < window:
            size = max(powers)
            powers[2 * size] = _ranked(powers[size], _ahead(powers[size], size))
        shorter, length = powers[max(powers)], max(powers)
        for size in sorted(powers, reverse=True):
            while length + size <= window - 1:
                shorter, length = _ranked(shorter, _ahead(powers[size], length)), length + size
        whole = _ranked(shorter, _ahead(text, window - 1))
        self.order = np.argsort(whole, kind="stable")
        self.whole_from, self.whole_to = self._blocks(whole[self.order])
        self.shorter_from, self.shorter_to = self._blocks(shorter[self.order])

        letters = text[self.order - 1]  # the word before each suffix
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text))])  # where each word's suffixes start
        self.planes, self.counts, self.zeros = [], [], []
        for bit in range(int(text.max(initial=0)).bit_length() - 1, -1, -1):
            ones = (letters >> bit & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            packed = np.concatenate([packed, np.zeros(16 - len(packed) % 8, np.uint8)]).view("<u8")
            self.planes.append(packed)
            self.counts.append(np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)]))
            self.zeros.append(len(letters) - int(ones.sum()))
            letters = np.concatenate([letters[~ones], letters[ones]])
        words = np.arange(len(self.first) - 1)
        self.starts = self._descend(words, np.zeros(len(words), dtype=np.int64))

    @staticmethod
    def _blocks(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First place of each run of equal values, and the place after it, for every place."""
        new = np.flatnonzero(np.concatenate([[True], ranks[1:] != ranks[:-1]]))
        lengths = np.diff(np.append(new, len(ranks)))
        return np.repeat(new, lengths), np.repeat(new + lengths, lengths)

    def _descend(self, words: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Follow the words' bits down the wavelet matrix from places in the transform."""
        top = len(self.planes) - 1
        for level, (plane, counts, zeros) in enumerate(zip(self.planes, self.counts, self.zeros)):
            below = plane[at >> 6] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))
            ones = counts[at >> 6] + np.bitwise_count(below)
            at = np.where(words >> (top - level) & 1, zeros + ones, at - ones)
        return at

    def extend(self, words: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix intervals of each match with one more word to its left."""
        base = self.first[words] - self.starts[words]
        return base + self._descend(words, low), base + self._descend(words, high)

    def match_windows(self, text: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Search passages that occur in the index, right to left: for each place of the text that
        starts a window inside its passage, a suffix that starts with the same window; else -1."""
        found = np.full(len(text), -1, dtype=np.int64)
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(self.order), np.int64)
        live = np.arange(len(starts))
        for step in range(1, int(lengths.max(initial=0)) + 1):
            live = live[lengths[live] >= step]
            at = starts[live] + lengths[live] - step
            if step > self.window:  # drop the last word of the match, then go on to the left
                low[live], high[live] = self.shorter_from[low[live]], self.shorter_to[low[live]]
            low[live], high[live] = self.extend(text[at], low[live], high[live])
            if step >= self.window:
                found[at] = low[live]
        return found
