"""A compressed full-text index over sequences of words: a wavelet tree of the Burrows-Wheeler transform."""

from __future__ import annotations

import numpy as np


class BitRows:
    """Bits packed into 64-bit numbers, with a count of the set bits before each number."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.bits = np.zeros(len(bits) // 64 + 1, np.uint64)
        self.bits.view(np.uint8)[: len(packed)] = packed
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.bits)))).astype(np.int32)

    def ones(self, end: np.ndarray) -> np.ndarray:
        """Set bits before each place."""
        at = end >> 6
        below = (np.uint64(1) << (end & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[at] + np.bitwise_count(self.bits[at] & below)


class WaveletTree:
    """Counts of any symbol before any place of a sequence, in one step per bit of the symbol."""

    def __init__(self, symbols: np.ndarray, size: int):
        self.levels = []
        for shift in reversed(range(max(1, int(size - 1).bit_length()))):
            bits = (symbols >> shift) & 1 == 1
            self.levels.append((shift, int(len(bits) - np.count_nonzero(bits)), BitRows(bits)))
            symbols = np.concatenate((symbols[~bits], symbols[bits]))
        every = np.arange(size)
        self.origin = self.descend(every, np.zeros(size, np.int64))

    def descend(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        for shift, zeros, bits in self.levels:
            ones = bits.ones(place)
            place = np.where((symbol >> shift) & 1 == 1, zeros + ones, place - ones)
        return place

    def count(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Occurrences of each symbol before the place beside it."""
        return self.descend(symbol, end) - self.origin[symbol]


class FmIndex:
    """Index over several sequences of 64-bit words. Matches never cross from one sequence to the next."""

    def __init__(self, sequences: list[np.ndarray]):
        lengths = np.array([len(s) for s in sequences], np.int64)
        self.ends = np.cumsum(lengths + 1) - 1  # each sequence is followed by an end mark, symbol 0
        self.starts = self.ends - lengths
        known, symbols = np.unique(np.concatenate(sequences), return_inverse=True)
        self.text = np.zeros(int(lengths.sum()) + len(lengths), np.int64)
        is_word = np.ones(len(self.text), bool)
        is_word[self.ends] = False
        self.text[is_word] = symbols + 1
        self.places = self._sorted_suffixes()
        size = len(known) + 1
        self.smaller = np.concatenate(([0], np.cumsum(np.bincount(self.text, minlength=size))))
        self.tree = WaveletTree(self.text[self.places - 1], size)

    def _sorted_suffixes(self) -> np.ndarray:
        """Starts of all suffixes in sorted order; end marks differ from each other, the earlier being the smaller."""
        n = len(self.text)
        rank = self.text + len(self.ends)
        rank[self.ends] = np.arange(len(self.ends))
        step = 1
        while True:
            following = np.zeros(n, np.int64)
            following[: n - step] = rank[step:] + 1
            pair = rank * (n + len(self.ends) + 2) + following
            order = np.argsort(pair, kind="stable")
            new = np.ones(n, bool)
            new[1:] = pair[order[1:]] != pair[order[:-1]]
            rank = np.empty(n, np.int64)
            rank[order] = np.cumsum(new) - 1
            if new.all():
                return order
            step *= 2

    def matching_statistics(self, ends: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each place, how many words before it (``limit`` at most) occur elsewhere too, by backward search.

        Also returns the bounds of the suffixes that start with the last words found.
        """
        length = np.zeros(len(ends), np.int64)
        low, high = np.zeros(len(ends), np.int64), np.full(len(ends), len(self.text), np.int64)
        live = np.arange(len(ends))
        for back in range(1, limit + 1):
            symbol = self.text[ends[live] - back]
            new_low = self.smaller[symbol] + self.tree.count(symbol, low[live])
            new_high = self.smaller[symbol] + self.tree.count(symbol, high[live])
            found = (new_high - new_low > 1) & (symbol > 0)
            live = live[found]
            low[live], high[live], length[live] = new_low[found], new_high[found], back
        return length, low, high

    def earliest(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The first place in the text among the suffixes within each pair of bounds."""
        bounds, which = np.unique(np.stack((low, high), axis=1), axis=0, return_inverse=True)
        if not len(bounds):
            return np.zeros(0, np.int64)
        padded = np.append(self.places, len(self.text))
        return np.minimum.reduceat(padded, bounds.ravel())[::2][which.ravel()]
