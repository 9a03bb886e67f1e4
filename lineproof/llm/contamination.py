"""Benchmark passages in training documents, found by a prefix-filtered containment join.

A benchmark item is cut into windows of a fixed number of words. A document
contains a window only if it contains every shingle (two neighbouring words)
of it, so looking up one shingle per window is enough: the one that is rarest
over all documents. Each hit fixes where the window must lie; it is dropped
when the document has no room for it there, and otherwise compared word by
word.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineproof.llm.frames import annotate
from lineproof.llm.word_pieces import ranges
from lineproof.llm.words import LETTERS_AND_DIGITS, HashSet, Words, runs, split_words

WINDOW_WORDS = 10
BLOCK_BYTES = 16_000_000  # benchmark text that one pass over the documents looks for
FOUND = "n_words bigint, hit_words array<int>, item_ids array<string>"


@dataclass
class Windows:
    """The windows of a block of items: word hashes side by side, lengths, items, and the shingles to look up."""

    words: np.ndarray  # one row per window, zero behind short ones
    length: np.ndarray
    item: np.ndarray
    item_ids: list[str | None]

    @property
    def shingles(self) -> np.ndarray:
        """Hashes of the shingles of each window, zero where a short window has none."""
        both = _shingle(self.words[:, :-1], self.words[:, 1:])
        both[np.arange(1, self.words.shape[1]) >= self.length[:, None]] = 0
        single = self.length == 1
        both[single, 0] = self.words[single, 0]
        return both


def _shingle(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left * np.uint64(0x9FB21C651E98DF25)) ^ (right >> np.uint64(7)) ^ (right << np.uint64(57))


def _words(texts: pa.Array) -> Words:
    return split_words(texts, LETTERS_AND_DIGITS, lower=True)


def item_windows(ids: list[str | None], texts: list[str | None], size: int) -> Windows:
    """All windows of ``size`` words; an item with fewer words, but not none, is one window."""
    words = _words(pa.array(texts, pa.string()))
    at, _ = runs(words.hash, words.first, size)
    short = np.flatnonzero((words.per_text > 0) & (words.per_text < size))
    start = np.concatenate([at, words.first[short]])
    length = np.concatenate([np.full(len(at), size), words.per_text[short]])
    padded = np.concatenate([words.hash, np.zeros(size, np.uint64)])
    grid = padded[start[:, None] + np.arange(size)]
    grid[np.arange(size) >= length[:, None]] = 0
    return Windows(grid, length, words.text_of_word[start], ids)


def shingle_counts(docs: DataFrame, windows: Windows) -> dict[int, int]:
    """How often each of the windows' shingles occurs over all documents."""
    wanted = docs.sparkSession.sparkContext.broadcast(HashSet(windows.shingles.ravel()))

    def count(texts: pa.Array) -> list[pa.Array]:
        words = _words(texts).hash
        found = Counter()
        for hashes in (_shingle(words[:-1], words[1:]), words):
            _, index = wanted.value.find(hashes)
            found.update(dict(zip(*(x.tolist() for x in np.unique(index, return_counts=True)))))
        per_text = [None] * len(texts)
        if per_text:
            per_text[0] = list(found.items())
        return [pa.array(per_text, pa.map_(pa.int32(), pa.int64()))]

    counted = (annotate(docs, count, "counts map<int, bigint>", carry=["doc_id"])
               .select(F.explode("counts").alias("shingle", "n")).groupBy("shingle").agg(F.sum("n").alias("n")))
    hashes = wanted.value.hashes
    return {int(hashes[row.shingle]): row.n for row in counted.collect()}  # no more rows than the block has shingles


def passage_finder(windows: Windows, counts: dict[int, int]) -> Callable[[pa.Array], list[pa.Array]]:
    """A function from texts to their word counts, the positions of their hit words and the items found."""
    shingles = windows.shingles
    rarity = np.array([[counts.get(s, 0) if s else np.iinfo(np.int64).max for s in row] for row in shingles.tolist()],
                      np.int64).reshape(shingles.shape)
    offset = rarity.argmin(axis=1)
    prefix = shingles[np.arange(len(shingles)), offset]
    order = np.argsort(prefix, kind="stable")
    known = HashSet(prefix)
    first = np.searchsorted(prefix[order], np.concatenate([known.hashes, [np.uint64(2**64 - 1)]]))
    single = bool((windows.length == 1).any())

    def find(texts: pa.Array) -> list[pa.Array]:
        words = _words(texts)
        n = len(words.hash)
        lookups = [_shingle(words.hash[:-1], words.hash[1:])] + [words.hash] * single
        at, index = (np.concatenate(x) for x in zip(*(known.find(h) for h in lookups)))
        many = first[index + 1] - first[index]
        window = order[ranges(first[index], many)]
        start = np.repeat(at, many) - offset[window]
        text = np.searchsorted(words.first, np.repeat(at, many), side="right") - 1
        length = windows.length[window]
        fits = (start >= words.first[text]) & (start + length <= words.first[text + 1])
        window, start, text, length = window[fits], start[fits], text[fits], length[fits]
        same = np.ones(len(window), dtype=bool)
        for i in range(windows.words.shape[1]):
            same &= (i >= length) | (words.hash[np.minimum(start + i, n - 1)] == windows.words[window, i])
        window, start, text, length = window[same], start[same], text[same], length[same]
        hit_words = [[] for _ in range(len(texts))]
        item_ids = [[] for _ in range(len(texts))]
        hits = np.unique(ranges(start, length))
        for k, word in zip((np.searchsorted(words.first, hits, side="right") - 1).tolist(), hits.tolist()):
            hit_words[k].append(word - int(words.first[k]))
        for k, item in {*zip(text.tolist(), windows.item[window].tolist())}:
            item_ids[k].append(windows.item_ids[item])
        return [pa.array(words.per_text), pa.array(hit_words, pa.list_(pa.int32())), pa.array(item_ids, pa.list_(pa.string()))]

    return find


def find_benchmark_passages(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS,
                            carry: list[str] | None = None) -> DataFrame:
    """Mark the words of every document that lie in a passage of a benchmark item.

    ``items`` has item_id and text. Returns ``row`` (the ``carry`` columns of
    the document, all by default), n_words, hit_words (positions of words
    inside any window of an item, ascending) and item_ids (the items found,
    distinct, sorted as strings). Null and empty texts have no words; an item
    without an id marks words but is not listed; an item repeated under one id
    counts once. An empty benchmark marks nothing. The benchmark is looked for
    in blocks of ``BLOCK_BYTES``, so its size is not limited by a task's memory.
    """
    items = items.select(F.col("item_id").cast("string").alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    names = docs.columns if carry is None else carry
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        windows = item_windows([r.item_id for r in rows], [r.text for r in rows], window_words)
        finder = docs.sparkSession.sparkContext.broadcast((windows, shingle_counts(docs, windows)))
        source = docs if found is None else found.select("*", F.col("row.text").alias("text"))
        carried = [*dict.fromkeys([*names, "text"])] if blocks > 1 else names  # later blocks read the text again
        marked = annotate(source, _Finder(finder), FOUND, carry=carried if found is None else ["row", *FOUND_NAMES])
        found = marked if found is None else _merged(marked)
    return found.withColumn("item_ids", F.array_sort(F.array_compact(F.array_distinct("item_ids"))))


FOUND_NAMES = ("n_words", "hit_words", "item_ids")


def _merged(marked: DataFrame) -> DataFrame:
    """Join what one block found to what the earlier ones had."""
    return marked.select(F.col("row.row").alias("row"), "n_words",
                         F.array_sort(F.array_union("row.hit_words", "hit_words")).alias("hit_words"),
                         F.array_union("row.item_ids", "item_ids").alias("item_ids"))


class _Finder:
    """Builds the lookup once in each task from the broadcast windows."""

    def __init__(self, shared):
        self.shared, self.find = shared, None

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        self.find = self.find or passage_finder(*self.shared.value)
        return self.find(texts)
