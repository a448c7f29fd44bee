"""A compressed full-text index over sequences of integers.

The Burrows-Wheeler transform of the text is kept in a wavelet matrix of packed
bits.  Backward search extends many patterns by one symbol at a time.
"""

from __future__ import annotations

import numpy as np


class PackedBits:
    """Bits with the number of ones before any place."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, np.uint64)
        self.words.view(np.uint8)[:len(packed)] = packed
        counts = np.bitwise_count(self.words).astype(np.int32)
        self.before = np.cumsum(counts, dtype=np.int32) - counts

    def ones(self, place: np.ndarray) -> np.ndarray:
        word = place >> 6
        low = (np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & low)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of the suffixes in order; the text must end with its one smallest symbol."""
    _, rank = np.unique(text, return_inverse=True)
    n, step = len(text), 1
    while True:
        after = np.zeros(n, np.int64)
        after[:n - step] = rank[step:] + 1
        key = rank * (n + 1) + after
        order = np.argsort(key)
        key = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])])
        if rank[order[-1]] == n - 1:
            return order
        step *= 2


class FmIndex:
    """Of a text with symbols 0 (once, at the end) to ``symbols`` - 1."""

    def __init__(self, text: np.ndarray, symbols: int):
        self.suffixes = suffix_array(text)
        column = text[self.suffixes - 1].astype(np.int64)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=symbols))])
        self.levels: list[tuple[int, int, PackedBits]] = []
        for shift in range(max(1, int(symbols - 1).bit_length()) - 1, -1, -1):
            bit = (column >> shift & 1).astype(bool)
            self.levels.append((shift, int(len(bit) - bit.sum()), PackedBits(bit)))
            column = np.concatenate([column[~bit], column[bit]])
        every = np.arange(symbols)
        self.base = self.first[:-1] - self.place(every, np.zeros(symbols, np.int64))

    def place(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where a place of the transform comes to lie below all levels of the wavelet matrix."""
        for shift, zeros, bits in self.levels:
            ones = bits.ones(at)
            at = np.where(symbol >> shift & 1, zeros + ones, at - ones)
        return at

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffix intervals of patterns with one more symbol in front."""
        base = self.base[symbol]
        return base + self.place(symbol, low), base + self.place(symbol, high)

    def repeated(self, text: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which stretches of ``size`` symbols the index holds more than once, and their suffix intervals.

        Each stretch is matched backward from its end for as long as it has another
        match; those that reach the full size are returned.
        """
        live = np.arange(len(starts))
        last = text[starts + size - 1]
        low, high = self.first[last], self.first[last + 1]
        for back in range(size - 2, -1, -1):
            more = high - low > 1
            live, low, high = live[more], low[more], high[more]
            low, high = self.extend(text[starts[live] + back], low, high)
        more = high - low > 1
        return live[more], low[more], high[more]
