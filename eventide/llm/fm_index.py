"""A compressed full-text index over sequences of numbers, searched backwards."""

from __future__ import annotations

import numpy as np

ONE = np.uint64(1)


class WaveletTree:
    """Ranks of symbols in a sequence, from one bit vector for each bit of a symbol."""

    def __init__(self, symbols: np.ndarray, bits: int) -> None:
        self.levels = []
        for bit in range(bits - 1, -1, -1):
            ones = (symbols >> bit) & 1 == 1
            packed = np.packbits(np.pad(ones, (0, 64 + -len(ones) % 64)), bitorder="little").view(np.uint64)
            before = np.cumsum(np.bitwise_count(packed), dtype=np.int64) - np.bitwise_count(packed)
            self.levels.append((bit, packed, before, len(ones) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
        #: Where each symbol's occurrences begin on the last level.
        self.begin = np.zeros(1 << bits, np.int64)
        self.begin = self._follow(np.arange(1 << bits), self.begin)

    def _follow(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Where each place leads, if its symbol is followed through all levels."""
        for bit, packed, before, zeros in self.levels:
            block = place >> 6
            ones = before[block] + np.bitwise_count(packed[block] & ((ONE << (place & 63).astype(np.uint64)) - ONE))
            place = np.where((symbol >> bit) & 1 == 1, zeros + ones, place - ones)
        return place

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How often each symbol stands before its place."""
        return self._follow(symbol, place) - self.begin[symbol]


class FMIndex:
    """An index of texts, given as one array of numbers from 1 in which each text ends with 0."""

    def __init__(self, text: np.ndarray) -> None:
        self.suffixes = self._sorted_suffixes(text)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=2))])
        self.before = WaveletTree(text[self.suffixes - 1], max(1, int(text.max(initial=1)).bit_length()))

    @staticmethod
    def _sorted_suffixes(text: np.ndarray) -> np.ndarray:
        """Starts of suffixes in order.  Ends of texts count as different, in order of their place."""
        ends = text == 0
        rank = np.where(ends, np.cumsum(ends) - 1, text.astype(np.int64) + int(ends.sum()))
        step = 1
        while True:
            key = (rank.astype(np.uint64) << np.uint64(32)) | np.pad(rank[step:], (0, min(step, len(rank)))).astype(np.uint64)
            order = np.argsort(key)
            new = np.concatenate([[0], np.cumsum(key[order][1:] != key[order][:-1])])
            rank = np.empty(len(text), np.int64)
            rank[order] = new
            if new[-1] == len(text) - 1:
                return order
            step *= 2

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row of ``patterns``, the range of sorted suffixes that begin with it."""
        low, high = self.first[patterns[:, -1]], self.first[patterns[:, -1] + 1]
        for symbol in patterns[:, -2::-1].T:
            low, high = (self.first[symbol] + self.before.rank(symbol, at) for at in (low, high))
        return low, high
