"""Token ids of words, looked up in a table that each Python worker fills as it meets new words.

Natural text repeats its words, so a tokenizer that never joins characters
across a space needs to see each word only once per worker.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np

MOST_WORDS = 300_000  # entries kept before the table starts anew, about 100 MB


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes of many ranges, one after the other."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.arange(total) + np.repeat(starts - before, lengths)


class WordPieces:
    """Ids for each word that ``encode`` (a list of words to a list of id lists) has been asked for."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], most_words: int = MOST_WORDS):
        self.encode = encode
        self.most_words = most_words
        self.clear()

    def clear(self) -> None:
        self.entry: dict[str, int] = {}
        self.ids = np.zeros(0, np.int32)
        self.start = np.zeros(1, np.int64)

    def entries(self, words: list[str]) -> np.ndarray:
        """The table entry of each word; words not met before are encoded in one call."""
        if len(self.entry) > self.most_words:
            self.clear()
        found = list(map(self.entry.get, words))
        if None in found:
            new = [w for w in dict.fromkeys(words) if w not in self.entry]
            ids = self.encode(new)
            lengths = np.fromiter(map(len, ids), np.int64, len(ids))
            joined = np.fromiter(chain.from_iterable(ids), np.int32, int(lengths.sum()))
            self.added(new, ids, joined)
            self.entry.update(zip(new, range(len(self.entry), len(self.entry) + len(new))))
            self.ids = np.concatenate([self.ids, joined])
            self.start = np.concatenate([self.start, self.start[-1] + np.cumsum(lengths)])
            found = list(map(self.entry.get, words))
        return np.array(found, np.int64)

    def added(self, words: list[str], ids: list[list[int]], joined: np.ndarray) -> None:
        """Called with each lot of new words and their ids, also joined, for tables that keep more about them."""

    def pieces(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the given entries in order, and how many each entry has."""
        lengths = self.start[entries + 1] - self.start[entries]
        return self.ids[ranges(self.start[entries], lengths)], lengths


def per_text(counts: np.ndarray, words_before: np.ndarray) -> np.ndarray:
    """Where each text's ids begin, from the ids of each word and the words before each text."""
    return np.concatenate([[0], np.cumsum(counts)])[words_before]
