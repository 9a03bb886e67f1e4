"""Word splitting and hashing over whole Arrow text columns.

Texts are cut into words and every word gets a 64-bit hash with a handful of
numpy passes over the raw UTF-8 bytes, so no step loops over words in Python.
A word separator is always a single ASCII byte; bytes from 0x80 on belong to
words, which makes the byte-wise rules equal to the character-wise ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

PIECE_BYTES = 2_000_000  # text handled at once; keeps the working arrays in tens of megabytes
TEXT_BITS = np.uint64(16)  # for the number of a text within a piece, in keys that hold a text and a hash

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Words are runs of anything but white space (space and 0x09 to 0x0D).
SPACE_SEPARATED = np.zeros(256, dtype=bool)
SPACE_SEPARATED[[9, 10, 11, 12, 13, 32]] = True

#: Words are runs of ASCII digits, lower-case letters and non-ASCII characters.
LETTERS_AND_DIGITS = np.zeros(256, dtype=bool)
LETTERS_AND_DIGITS[:128] = True
LETTERS_AND_DIGITS[48:58] = False
LETTERS_AND_DIGITS[97:123] = False

_powers: dict[int, np.ndarray] = {}


def powers_of(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n``; kept for the next call."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        size = max(n, PIECE_BYTES + 1)
        known = np.full(size, base, dtype=np.uint64)
        known[0] = 1
        known = np.multiply.accumulate(known)
        if n <= 2 * PIECE_BYTES:
            _powers[base] = known
    return known[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any part of them is usable."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def text_keys(text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Keys that sort by text and keep the upper 48 bits of each hash."""
    return (text.astype(np.uint64) << (np.uint64(64) - TEXT_BITS)) | (hashes >> TEXT_BITS)


@dataclass
class Words:
    """The words of a run of texts, in order.

    ``data``: the bytes after lower-casing; ``text_start``: where each text
    begins in them, with the total length at the end; ``start``, ``end`` and
    ``hash``: one entry per word; ``first``: index of each text's first word,
    with the word count at the end.
    """

    data: np.ndarray
    text_start: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    @property
    def per_text(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.per_text)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and where each text starts; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[starts[0]:starts[-1]], starts - starts[0]


def split_words(texts: pa.Array, separators: np.ndarray, lower: bool) -> Words:
    """Split and hash all texts of a column (see ``pieces`` for large ones)."""
    data, text_start = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    n = len(data)
    inside = ~separators[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = np.zeros(n + 1, dtype=bool)
    ends[1:] = inside
    ends[:-1] &= ~inside
    edges = text_start[:-1]
    edges = edges[edges < n]
    begins[edges] = inside[edges]
    later = edges[edges > 0]
    ends[later] = inside[later - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers_of(_BASE, n), out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * powers_of(_BASE_INVERSE, n + 1)[start])
    return Words(data, text_start, start, end, hashes, np.searchsorted(start, text_start))


def pieces(batches: Iterator[pa.RecordBatch], text_column: str = "text",
           most_bytes: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows whose texts hold about ``most_bytes``; a longer text stands alone."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        _, starts = text_bytes(batch.column(batch.schema.get_field_index(text_column)))
        row = 0
        while row < batch.num_rows:
            stop = int(np.searchsorted(starts, starts[row] + most_bytes, side="right")) - 1
            stop = min(max(stop, row + 1), row + (1 << int(TEXT_BITS)) - 1, batch.num_rows)
            yield batch.slice(row, stop - row)
            row = stop


def runs(values: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``length`` consecutive words that stays inside one text.

    Returns the index of each run's first word and the run's hash.
    """
    n = len(values)
    if n < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    m = n - length + 1
    rolled = values[:m].copy()
    for i in range(1, length):
        rolled *= np.uint64(_BASE)
        rolled += values[i:i + m]
    last = np.repeat(first[1:], np.diff(first))[:m]  # where the text of each word ends
    at = np.flatnonzero(np.arange(m) + length <= last)
    return at, mix(rolled[at])


class HashSet:
    """A sorted set of 64-bit hashes with a bitmap in front, for looking up long arrays."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes.astype(np.uint64))
        self.bits = max(16, int(len(self.hashes)).bit_length() + 4)
        self.marked = np.zeros(1 << self.bits, dtype=bool)
        self.marked[self._slot(self.hashes)] = True

    def _slot(self, hashes: np.ndarray) -> np.ndarray:
        return hashes >> np.uint64(64 - self.bits)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``hashes`` that hold members, and each one's index in the sorted set."""
        if not len(self.hashes):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.flatnonzero(self.marked[self._slot(hashes)])
        index = np.searchsorted(self.hashes, hashes[at])
        index[index == len(self.hashes)] = 0
        same = self.hashes[index] == hashes[at]
        return at[same], index[same]
