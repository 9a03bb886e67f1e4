"""A compressed full-text index over sequences of symbols, searched backwards through a wavelet matrix."""

from __future__ import annotations

import numpy as np


class BitRow:
    """Packed bits with a running count for every 64, so that ``ones`` before any position is one lookup and a popcount."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[:len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words[:-1]), dtype=np.int64)]).astype(np.int32)
        self.zeros = len(bits) - int(bits.sum())

    def ones(self, position: np.ndarray) -> np.ndarray:
        block = position >> 6
        below = (np.uint64(1) << (position & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[block] + np.bitwise_count(self.words[block] & below)


class WaveletMatrix:
    """Counts a symbol before any position of a sequence, in one step for each bit of the symbols."""

    def __init__(self, sequence: np.ndarray, symbols: int):
        self.rows: list[BitRow] = []
        self.bits = max(int(symbols - 1).bit_length(), 1)
        for level in reversed(range(self.bits)):
            bits = (sequence >> level & 1).astype(np.uint8)
            self.rows.append(BitRow(bits))
            sequence = np.concatenate([sequence[bits == 0], sequence[bits == 1]])
        self.begin = self._follow(np.arange(symbols), np.zeros(symbols, np.int64))

    def _follow(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        for level, row in zip(reversed(range(self.bits)), self.rows):
            ones = row.ones(position)
            position = np.where(symbol >> level & 1, row.zeros + ones, position - ones)
        return position

    def count(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        return self._follow(symbol, position) - self.begin[symbol]


class FMIndex:
    """Index of a text of symbols (0 separates passages) for patterns of up to ``depth`` symbols.

    Suffixes are sorted by their first ``depth`` symbols and then by ``order``,
    so the first suffix of a pattern's range is its earliest occurrence.
    """

    def __init__(self, text: np.ndarray, order: np.ndarray, depth: int):
        self.symbols = int(text.max(initial=0)) + 1
        suffixes = np.lexsort((order, _ranks(text, depth)))
        self.place = suffixes.astype(np.int32)
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=self.symbols))])
        self.wavelet = WaveletMatrix(text[suffixes - 1], self.symbols)

    def ranges(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row of ``patterns`` the suffixes that begin with it, by backward search."""
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), len(self.place), np.int64)
        for symbol in patterns.T[::-1]:
            low = self.before[symbol] + self.wavelet.count(symbol, low)
            high = self.before[symbol] + self.wavelet.count(symbol, high)
        return low, high


def _ranks(text: np.ndarray, depth: int) -> np.ndarray:
    """Numbers that order the suffixes by their first ``depth`` symbols; doubles the length in each step."""
    ranks, length = text.astype(np.int64), 1
    while length < depth:
        step = min(length, depth - length)
        after = np.zeros_like(ranks)
        after[:-step] = ranks[step:]
        ranks = np.unique(ranks * (int(ranks.max(initial=0)) + 1) + after, return_inverse=True)[1]
        length += step
    return ranks
