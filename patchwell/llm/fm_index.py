"""A compressed full-text index over word numbers, searched backwards for many patterns at once."""

from __future__ import annotations

import numpy as np

DEPTH = 32


class WaveletMatrix:
    """Ranks of symbols in a sequence: one packed bit vector per bit of a symbol."""

    def __init__(self, symbols: np.ndarray, kinds: int):
        self.levels, self.size = [], len(symbols)
        for level in reversed(range(max(1, int(kinds - 1).bit_length()))):
            bit = (symbols >> level) & 1 == 1
            packed = np.zeros(len(symbols) // 64 + 1, dtype=np.uint64)
            packed.view(np.uint8)[:(len(symbols) + 7) // 8] = np.packbits(bit, bitorder="little")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed[:-1]), dtype=np.int64)])
            self.levels.append((level, packed, before, int(len(symbols) - bit.sum())))
            symbols = np.concatenate([symbols[~bit], symbols[bit]])
        self.first = self._place(np.arange(kinds), np.zeros(kinds, dtype=np.int64))

    def _place(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        for level, packed, before, zeros in self.levels:
            block = end >> 6
            below = (np.uint64(1) << (end & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[block] + np.bitwise_count(packed[block] & below)
            end = np.where((symbol >> level) & 1, zeros + ones, end - ones)
        return end

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol stands before each place."""
        return self._place(symbol, end) - self.first[symbol]


class WordIndex:
    """Index of a text of symbols from 0; finds patterns shorter than ``DEPTH``."""

    def __init__(self, text: np.ndarray):
        kinds = int(text.max()) + 1
        order, width = text.astype(np.int64), 1
        while width < DEPTH:
            after = np.zeros_like(order)
            after[:-width] = order[width:] + 1
            order = np.unique(order * (int(order.max()) + 2) + after, return_inverse=True)[1]
            width *= 2
        suffixes = np.argsort(order, kind="stable")
        self.begins = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=kinds))])
        self.text, self.before = text, WaveletMatrix(text[suffixes - 1], kinds)

    def repeated(self, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Which of the runs of ``width`` symbols at ``starts`` occur elsewhere too, and a number for each content.

        Each run is matched from its last symbol on, and given up once only one place is left.
        """
        live = np.arange(len(starts))
        last = self.text[starts + width - 1]
        low, high = self.begins[last], self.begins[last + 1]
        for step in range(2, width + 1):
            more = high - low > 1
            live, low, high = live[more], low[more], high[more]
            symbol = self.text[starts[live] + width - step]
            low = self.begins[symbol] + self.before.rank(symbol, low)
            high = self.begins[symbol] + self.before.rank(symbol, high)
        more = high - low > 1
        return live[more], low[more]
