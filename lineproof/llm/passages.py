"""Passages that occur earlier in the corpus, removed from every later place.

Windows of a fixed number of words are matched against compressed full-text
indexes. To keep that from comparing every document with every index, each
window has an anchor: the smallest hash among the short word runs inside it.
Equal windows have equal anchors, so neighbouring windows with one anchor
travel together, as a fragment, to the index of that anchor only, and
fragments whose anchor is unique in the corpus need not travel at all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineproof.llm.fm_index import FMIndex
from lineproof.llm.frames import annotate, store
from lineproof.llm.word_pieces import ranges
from lineproof.llm.words import SPACE_SEPARATED, Words, pieces, runs, split_words

WINDOW_WORDS = 20
ANCHOR_WORDS = 5
GROUP = 4  # words that make one symbol of an index; must divide the window
HOT_ANCHOR = 10_000  # documents from which on an anchor's windows travel one by one, each to an index of its own hash
INDEX_BYTES = 6_000_000  # text in one index, about
PLACE = "decimal(31,0)"  # document id and word position in one number, in corpus order


def slide(values: np.ndarray, take: np.ufunc, wide: int) -> None:
    """Replace each value by the smallest or largest of it and the ``wide - 1`` that follow."""
    length = 1
    while length < wide:
        step = min(length, wide - length)
        values[:-step] = take(values[:-step], values[step:])
        length += step


def anchored_windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, hash and anchor of every window of ``size`` words."""
    at, hashes = runs(words.hash, words.first, size)
    if not len(at):
        return at, hashes, hashes
    short = np.full(len(words.hash), np.uint64(2**64 - 1))
    where, values = runs(words.hash, words.first, ANCHOR_WORDS)
    short[where] = values
    slide(short, np.minimum, size - ANCHOR_WORDS + 1)
    return at, hashes, short[at]


def find_anchors(docs: DataFrame, size: int) -> DataFrame:
    """row_key and anchor: every occurrence, in every document, of a word run that is the anchor of a window around it."""
    def anchors(texts: pa.Array) -> list[pa.Array]:
        words = split_words(texts, SPACE_SEPARATED, lower=False)
        at, _, anchor = anchored_windows(words, size)
        where, values = runs(words.hash, words.first, ANCHOR_WORDS)
        around = np.zeros(len(words.hash), np.uint64)
        around[at] = anchor
        slide(around[::-1], np.maximum, size - ANCHOR_WORDS + 1)
        found = around[where] == values
        starts = np.searchsorted(where[found], words.first).astype(np.int32)
        return [pa.ListArray.from_arrays(starts, values[found].view(np.int64))]

    return annotate(docs, anchors, "anchors array<bigint>", carry=["row_key"]).select("row.row_key", F.explode("anchors").alias("anchor"))


def cut_fragments(marked: DataFrame, size: int) -> DataFrame:
    """Cut the windows with a repeated anchor out of documents (doc_id, row_key, text, anchors, hot).

    Returns key (the anchor, or the window's hash where the anchor is hot),
    doc_id, row_key, start (the first window's first word), windows (how many
    the fragment has) and words.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            doc_id, row_key, texts, repeated, hot = batch.columns
            words = split_words(texts, SPACE_SEPARATED, lower=False)
            at, hashes, anchor = anchored_windows(words, size)
            text = np.searchsorted(words.first, at, side="right") - 1
            # Whether an anchor is repeated or hot holds for the whole corpus, so the texts' lists can be joined.
            wanted = np.unique(repeated.flatten().to_numpy(zero_copy_only=False)).view(np.uint64)
            single = np.isin(anchor, np.unique(hot.flatten().to_numpy(zero_copy_only=False)).view(np.uint64))
            chosen = np.isin(anchor, wanted)
            at, hashes, anchor, text, single = (x[chosen] for x in (at, hashes, anchor, text, single))
            if not len(at):
                continue
            new = np.ones(len(at), dtype=bool)
            new[1:] = (np.diff(at) != 1) | (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | single[1:]
            first = np.flatnonzero(new)
            count = np.diff(np.append(first, len(at)))
            begin = words.start[at[first]]
            length = words.end[at[first] + count + size - 2] - begin
            offsets = np.append(0, np.cumsum(length)).astype(np.int32)
            data = words.data[ranges(begin, length)]
            cuts = pa.StringArray.from_buffers(len(first), pa.py_buffer(offsets), pa.py_buffer(data))
            key = np.where(single[first], hashes[first], anchor[first])
            source = pa.array(text[first])
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), doc_id.take(source), row_key.take(source),
                 pa.array((at[first] - words.first[text[first]]).astype(np.int32)), pa.array(count.astype(np.int32)), cuts],
                ["key", "doc_id", "row_key", "start", "windows", "words"])

    return marked.select("doc_id", "row_key", "text", "anchors", "hot").mapInArrow(
        cut, "key bigint, doc_id bigint, row_key bigint, start int, windows int, words string")


def later_windows(fragments: pa.StringArray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows of ``fragments`` (in corpus order) that occur earlier among them: fragment and offset of each."""
    words = split_words(fragments, SPACE_SEPARATED, lower=False)
    at, groups = runs(words.hash, words.first, GROUP)
    # One seat for each word and one more behind each fragment: every sequence below then ends in a separator.
    fragment = np.repeat(np.arange(len(fragments)), words.per_text + 1)
    offset = np.arange(len(fragment)) - np.repeat(words.first[:-1] + np.arange(len(fragments)), words.per_text + 1)
    symbol = np.zeros(len(fragment), np.int64)
    symbol[at + words.text_of_word[at]] = np.unique(groups, return_inverse=True)[1] + 1
    # Every GROUP-th symbol follows the last, so a window is size / GROUP neighbouring symbols.
    layout = np.lexsort((offset, offset % GROUP, fragment))
    seat = np.empty_like(layout)
    seat[layout] = np.arange(len(layout))
    index = FMIndex(symbol[layout], layout, size // GROUP)
    window, _ = runs(words.hash, words.first, size)
    window = window + words.text_of_word[window]
    earlier = np.zeros(len(window), dtype=bool)
    for block in range(0, len(window), 1 << 16):  # keeps the search's arrays in the processor's cache
        own = window[block:block + (1 << 16)]
        low, _ = index.ranges(symbol[own[:, None] + np.arange(0, size, GROUP)])
        earlier[block:block + (1 << 16)] = index.place[low] != seat[own]
    later = window[earlier]
    return fragment[later], offset[later]


def indexes_for(fragments: DataFrame) -> int:
    """How many indexes hold all fragments, at about ``INDEX_BYTES`` of text each."""
    return 1 + (fragments.agg(F.sum(F.octet_length("words"))).first()[0] or 0) // INDEX_BYTES


def match_fragments(distinct: DataFrame, size: int) -> DataFrame:
    """Build one index from the fragments of each partition and stream them through it.

    Returns key, words_hash, place and the runs of windows that occur earlier: later_from and later_to (exclusive).
    """
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        shard = pa.Table.from_batches(batches).sort_by("place").combine_chunks()
        fragment, offset = later_windows(shard["words"].combine_chunks(), size)
        breaks = np.flatnonzero((np.diff(fragment) != 0) | (np.diff(offset) != 1)) + 1
        first, last = (np.append(*x).astype(np.int64) for x in (([0], breaks), (breaks - 1, [len(offset) - 1])))
        if not len(offset):
            first = last = np.zeros(0, np.int64)
        starts = np.searchsorted(fragment[first], np.arange(len(shard) + 1)).astype(np.int32)
        runs_from, runs_to = (pa.ListArray.from_arrays(starts, x.astype(np.int32)) for x in (offset[first], offset[last] + 1))
        yield from pa.table({**{c: shard[c] for c in ("key", "words_hash", "place")},
                             "later_from": runs_from, "later_to": runs_to}).to_batches()

    return (distinct.select("key", "words_hash", F.col("place").cast(PLACE), "words")
            .mapInArrow(match, f"key bigint, words_hash bigint, place {PLACE}, later_from array<int>, later_to array<int>"))


def drop_words(texts: pa.Array, first: pa.ListArray, last: pa.ListArray, size: int) -> list[pa.Array]:
    """Word count, removed words and the remaining text, without the words of windows that start in ``first`` to ``last``."""
    words = split_words(texts, SPACE_SEPARATED, lower=False)
    text = np.repeat(np.arange(len(texts)), first.value_lengths().fill_null(0).to_numpy())
    change = np.zeros(len(words.hash) + 1, np.int64)
    np.add.at(change, words.first[text] + first.flatten().to_numpy(), 1)
    np.add.at(change, words.first[text] + last.flatten().to_numpy() + size - 1, -1)
    kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
    n_kept = np.bincount(words.text_of_word[kept], minlength=len(texts))
    length = words.end[kept] - words.start[kept] + 1  # with the space behind it
    length[np.cumsum(n_kept)[n_kept > 0] - 1] -= 1  # but none behind the last word
    data = np.append(words.data, np.uint8(32))[ranges(words.start[kept], length)]
    ends = np.cumsum(length)
    inner = np.ones(len(kept), dtype=bool)
    inner[np.cumsum(n_kept)[n_kept > 0] - 1] = False
    data[ends[inner] - 1] = 32
    offsets = np.append(0, ends)[np.append(0, np.cumsum(n_kept))].astype(np.int32)
    left = pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(data))
    return [pa.array(words.per_text), pa.array(words.per_text - n_kept), left]


def remove_repeated_passages(docs: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Remove the words of every window of ``size`` words that also starts earlier in the corpus.

    Earlier means in a document with a smaller doc_id, or nearer the beginning
    of the same one; windows are judged on the texts as given. Returns doc_id,
    n_words, n_removed and kept (the other words, joined by one space). Null
    and empty texts have no words; null ids come first; rows with one id count
    as one document, so a repeated row does not remove its twin.
    """
    if size % GROUP or size < ANCHOR_WORDS:
        raise ValueError(f"the window must be a multiple of {GROUP} words and hold {ANCHOR_WORDS}")
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", text.alias("text"), F.xxhash64("doc_id", text).alias("row_key"))
    anchors = find_anchors(keyed, size)
    repeated = store(anchors.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "repeated-anchors")
    marks = (anchors.join(repeated, "anchor").groupBy("row_key")
             .agg(F.collect_set("anchor").alias("anchors"),  # no more than the document has windows
                  F.collect_set(F.when(F.col("n") > HOT_ANCHOR, F.col("anchor"))).alias("hot")))
    place = F.expr(f"CAST(coalesce(doc_id, {-2**63 + 1}L) AS DECIMAL(19, 0)) * 2147483648 + start").cast(PLACE)
    fragments = (store(cut_fragments(keyed.join(marks.hint("shuffle_hash"), "row_key"), size), "fragments")
                 .withColumn("words_hash", F.xxhash64("words")).withColumn("place", place))

    distinct = (fragments.groupBy("key", "words").agg(F.min("place").alias("place"))
                .repartition(indexes_for(fragments), "key").withColumn("words_hash", F.xxhash64("words")))
    matched = store(match_fragments(distinct, size).withColumnRenamed("place", "first_place"), "matched-fragments")
    whole = F.col("place") > F.col("first_place")  # all windows of a fragment's later occurrences occur earlier
    shifted = lambda c: F.transform(c, lambda x: x + F.col("start"))
    later = (fragments.select("key", "words_hash", "row_key", "place", "start", "windows")
             .join(matched, ["key", "words_hash"]).where(whole | (F.size("later_from") > 0))
             .select("row_key", F.when(whole, F.array("start")).otherwise(shifted("later_from")).alias("first"),
                     F.when(whole, F.array(F.col("start") + F.col("windows"))).otherwise(shifted("later_to")).alias("last"))
             .groupBy("row_key").agg(F.collect_list(F.struct("first", "last")).alias("runs"))
             .select("row_key", F.flatten("runs.first").alias("first"), F.flatten("runs.last").alias("last")))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            yield pa.RecordBatch.from_arrays([batch.column(0), *drop_words(*batch.columns[1:], size)],
                                             ["doc_id", "n_words", "n_removed", "kept"])

    return (keyed.join(later.hint("shuffle_hash"), "row_key", "left").select("doc_id", "text", "first", "last")
            .mapInArrow(remove, "doc_id bigint, n_words bigint, n_removed bigint, kept string"))
