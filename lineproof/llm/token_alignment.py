"""How the tokens of two tokenizers correspond, over a whole corpus.

Two tokens of a text are linked when they share bytes. The corpus gives every
pair of ids a count: how many of its links join them. The pairs are kept as an
inverted index: for every 64 documents and every pair that occurs in them there
is a bitmap of the documents that hold the pair, split into planes, one for
each binary digit of how often. Most bitmaps are empty and are not stored. The
bits of the planes give the counts, and the counts go back to the documents
along the same bitmaps, so links are never joined one by one, and those of
common pairs are not moved.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineproof.llm.frames import most_frequent, store
from lineproof.llm.word_pieces import ranges
from lineproof.llm.words import pieces, text_bytes

SPAN = 64  # documents under one bitmap, the bits of a long
COMMON_PAIRS = 500_000  # pairs whose counts every task holds; 8 MB
SPACE_MARK = "▁"
INDEX_SCHEMA = ("span bigint, place int, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, "
                "a int, b int, planes array<bigint>")
SCORE_SCHEMA = "span bigint, place int, n_best bigint, count_sum bigint"

# How byte-level vocabularies split a text before they merge bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_TEXT, LONG_BLANK = 50_000, re.compile(r"\s{50000}")


class ByteTokens:
    """A byte-level BPE vocabulary whose ids follow the order of its merges, read from a ``tokenizers`` file."""

    def __init__(self, path: str):
        self.plain = tokenizers.Tokenizer.from_file(path)
        self.plain.encode_special_tokens = True
        special = {t.content for t in self.plain.get_added_tokens_decoder().values()}
        letters = _byte_letters()
        vocabulary = {bytes(map(letters.__getitem__, token)): i for token, i in self.plain.get_vocab().items() if token not in special}
        self.fast = tiktoken.Encoding("byte tokens", pat_str=WORDS, mergeable_ranks=vocabulary, special_tokens={})
        self.length = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():
            self.length[i] = len(token)

    def encode(self, text: str) -> list[int]:
        if len(text) >= LONG_TEXT and LONG_BLANK.search(text):  # the fast library's pattern gives up on these
            return self.plain.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


def _byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable ones themselves, others from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {**{chr(b): b for b in printable}, **{chr(256 + i): b for i, b in enumerate(others)}}


class PieceTokens:
    """A SentencePiece model with the bytes of every piece."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.bytes = [bytes([int(name[3:5], 16)]) if self.model.is_byte(i) else name.replace(SPACE_MARK, " ").encode()
                      for i, name in enumerate(self.model.id_to_piece(list(range(self.model.get_piece_size()))))]
        self.length = np.array([len(b) for b in self.bytes], np.int64)
        self.joined = np.frombuffer(b"".join(self.bytes), np.uint8)
        self.start = np.cumsum(self.length) - self.length


@lru_cache(maxsize=2)
def _tokenizers(byte_path: str, piece_path: str) -> tuple[ByteTokens, PieceTokens]:
    """Both vocabularies, once for each Python worker."""
    return ByteTokens(byte_path), PieceTokens(piece_path)


@dataclass
class Tokens:
    """The tokens of a run of texts: ids, the byte after each (texts laid end to end), and each text's first token."""

    ids: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, lists: list[list[int]], length: np.ndarray) -> "Tokens":
        first = np.concatenate([[0], np.cumsum([len(x) for x in lists])]).astype(np.int64)
        ids = np.concatenate([np.array(x, np.int64) for x in lists]) if lists else np.zeros(0, np.int64)
        return cls(ids, np.cumsum(length[ids]), first)


def tokenize(texts: pa.Array, byte_tokens: ByteTokens, piece_tokens: PieceTokens) -> tuple[Tokens, Tokens]:
    """Both tokenizers' tokens of a space and each text; a text that the pieces do not spell exactly has none."""
    spaced = [f" {t}" if t else "" for t in texts.fill_null("").to_pylist()]
    lists = piece_tokens.model.encode([t[1:] for t in spaced], num_threads=1)
    found = Tokens.of(lists, piece_tokens.length)
    spelt = piece_tokens.joined[ranges(piece_tokens.start[found.ids], piece_tokens.length[found.ids])]
    edges = np.concatenate([[0], found.end])[found.first]
    exact = []
    for text, begin, end in zip(spaced, edges, edges[1:]):
        exact.append(spelt[begin:end].tobytes() == text.encode())
    lists = [ids if same else [] for ids, same in zip(lists, exact)]
    return (Tokens.of([byte_tokens.encode(t) if same and t else [] for t, same in zip(spaced, exact)], byte_tokens.length),
            Tokens.of(lists, piece_tokens.length))


def align(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each link the positions of its tokens in ``a`` and ``b``, and for each token of either the group it is in.

    Both cut the same bytes, so each stretch between neighbouring ends of
    either lies in one token of each and is one link. Ends of both close a group.
    """
    cuts = np.zeros((2, max(a.end.max(initial=0), b.end.max(initial=0)) + 1), bool)
    cuts[0, a.end] = cuts[1, b.end] = True
    links, both = np.flatnonzero(cuts[0] | cuts[1]), cuts[0] & cuts[1]
    before = lambda marks: np.cumsum(marks, dtype=np.int32) - marks
    groups = before(both)
    return before(cuts[0])[links], before(cuts[1])[links], groups[a.end], groups[b.end]


def spell_groups(a: Tokens, b: Tokens, group_a: np.ndarray, group_b: np.ndarray) -> pa.Array:
    """Each text's groups as ``a1,a2|b1;a3|b2,b3``: ids of both tokenizers in order."""
    side = np.concatenate([np.zeros(len(a.ids), np.int64), np.ones(len(b.ids), np.int64)])
    order = np.argsort(np.concatenate([group_a, group_b]) * 2 + side, kind="stable")
    ids, group, side = np.concatenate([a.ids, b.ids])[order], np.concatenate([group_a, group_b])[order], side[order]
    last = np.ones(len(ids), bool)  # of its side in its group
    last[:-1] = (group[1:] != group[:-1]) | (side[1:] != side[:-1])
    after = np.where(last, np.where(side == 0, ord("|"), ord(";")), ord(",")).astype(np.uint8)
    first = a.first + b.first  # of each text, among the tokens of both
    after[first[1:][np.diff(first) > 0] - 1] = 0  # no mark at the end of a text
    numbers = np.arange(ids.max(initial=0) + 1)
    width = len(str(len(numbers) - 1))
    spelt = np.zeros((len(numbers), width + 1), np.uint8)
    for k in range(width):
        power = 10**k
        spelt[:, width - 1 - k] = np.where((numbers >= power) | (k == 0), numbers // power % 10 + ord("0"), 0)
    digits = spelt[ids]
    digits[:, width] = after
    used = digits > 0
    ends = np.concatenate([[0], np.cumsum(used.sum(1))])[first]
    return pa.StringArray.from_buffers(len(first) - 1, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(digits[used]))


def postings(a: np.ndarray, b: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """For every 64 texts and pair of ids: the number of the span, both ids, and the planes of the texts that hold the pair."""
    shape = int(a.max(initial=0)) + 1, int(b.max(initial=0)) + 1
    keys, times = np.unique((text // SPAN * shape[0] + a) * shape[1] * SPAN + b * SPAN + text % SPAN, return_counts=True)
    key, bit = keys // SPAN, np.uint64(1) << (keys % SPAN).astype(np.uint64)
    begins = np.flatnonzero(np.diff(key, prepend=-1))
    planes = [np.bitwise_or.reduceat(np.where(times >> k & 1, bit, np.uint64(0)), begins)
              for k in range(int(times.max(initial=0)).bit_length())] if len(keys) else []
    planes = np.stack(planes, axis=1) if planes else np.zeros((0, 0), np.uint64)
    needed = (planes > 0) * np.arange(1, planes.shape[1] + 1)
    needed = needed.max(axis=1, initial=0)
    held = planes[np.arange(planes.shape[1]) < needed[:, None]].view(np.int64)
    lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(needed)]).astype(np.int32), held)
    key = key[begins]
    return key // shape[1] // shape[0], key // shape[1] % shape[0], key % shape[1], lists


@dataclass(frozen=True)
class Alignment:
    """``documents``: span, place, doc_id, n_a, n_b, n_groups, n_links and groups. ``postings``: span, a, b and planes."""

    documents: DataFrame
    postings: DataFrame


def align_tokenizers(docs: DataFrame, byte_path: str, piece_path: str) -> Alignment:
    """Encode every whole text with both tokenizers and index which tokens are linked.

    Tokenizer A (``byte_path``, byte-level) reads a space and the text, B
    (``piece_path``, SentencePiece) the text, before which it puts a space
    itself. Null and empty texts, and texts that B does not spell exactly,
    have no tokens. Repeated rows count each; other columns are ignored. Both
    files must be readable on every executor.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        byte_tokens, piece_tokens = _tokenizers(byte_path, piece_path)
        names, spans = [c.split()[0] for c in INDEX_SCHEMA.split(", ")], 0
        for batch in pieces(batches):
            part, doc_id, texts = batch.columns
            a, b = tokenize(texts, byte_tokens, piece_tokens)
            link_a, link_b, group_a, group_b = align(a, b)
            text = np.searchsorted(a.first, link_a, side="right") - 1
            rows, n = np.arange(batch.num_rows), batch.num_rows
            n_a, n_b, n_links = np.diff(a.first), np.diff(b.first), np.bincount(text, minlength=n)
            span, place = (part[0].as_py() << 32) + spans + rows // SPAN, rows % SPAN
            described = [span, place, doc_id, n_a, n_b, n_a + n_b - n_links, n_links, spell_groups(a, b, group_a, group_b)]
            yield _rows(names, described, [], n)
            of_span, id_a, id_b, planes = postings(a.ids[link_a], b.ids[link_b], text)
            yield _rows(names, [(part[0].as_py() << 32) + spans + of_span], [id_a, id_b, planes], len(of_span))
            spans += -(-n // SPAN)

    parted = docs.select(F.spark_partition_id().cast("bigint").alias("part"), F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    index = store(parted.mapInArrow(encode, INDEX_SCHEMA), "token-links")
    return Alignment(index.where("place IS NOT NULL").drop("a", "b", "planes"),
                     index.where("place IS NULL").select("span", "a", "b", "planes"))


def _rows(names: list[str], first: list, last: list, n: int) -> pa.RecordBatch:
    """A batch of the index with the given columns at its start and end and nulls between."""
    types = [pa.int64(), pa.int32(), *[pa.int64()] * 5, pa.string(), pa.int32(), pa.int32(), pa.list_(pa.int64())]
    between = [pa.nulls(n)] * (len(types) - len(first) - len(last))
    columns = [pa.array(c) if isinstance(c, np.ndarray) else c for c in (*first, *between, *last)]
    return pa.RecordBatch.from_arrays([c.cast(t) for c, t in zip(columns, types)], names)


def pair_counts(postings: DataFrame) -> DataFrame:
    """a, b, documents (that hold the pair), links (that join it) and best (no other ``a`` has more links with this ``b``)."""
    held = F.aggregate("planes", F.lit(0).cast("bigint"), lambda x, plane: x.bitwiseOR(plane))
    links = F.aggregate(F.transform("planes", lambda plane, k: F.call_function("shiftleft", F.bit_count(plane).cast("bigint"), k)),
                        F.lit(0).cast("bigint"), lambda x, y: x + y)
    counted = store(postings.groupBy("a", "b").agg(F.sum(F.bit_count(held)).alias("documents"), F.sum(links).alias("links")), "pair-counts")
    most = counted.groupBy("b").agg(F.max("links").alias("most"))
    return counted.join(most, "b").select("a", "b", "documents", "links", (F.col("links") == F.col("most")).alias("best"))


def score_documents(postings: DataFrame, counts: DataFrame) -> DataFrame:
    """span, place, n_best and count_sum of every document with links, from the counts of its pairs.

    n_best: its links whose pair is the best of its ``b``; count_sum: the counts of all its links added up.
    The counts of the ``COMMON_PAIRS`` with most links are sent to every task, which scores their bitmaps
    where they lie. Only bitmaps of other pairs are moved, to be joined to their counts.
    """
    keyed = counts.select(_pair_key().alias("pair"), (F.col("links") * 2 + F.col("best").cast("bigint")).alias("n"))
    pairs, values = most_frequent(keyed, "pair", COMMON_PAIRS)
    known = postings.sparkSession.sparkContext.broadcast((pairs, values))

    def lookup(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Which rows have a common pair, and where it stands among those."""
        pairs, wanted = known.value[0], batch.column("pair").to_numpy().view(np.uint64)
        index = np.minimum(np.searchsorted(pairs, wanted), len(pairs) - 1)
        return pairs[index] == wanted, index

    def score_common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, index = lookup(batch)
            value = known.value[1][index[found]]
            yield _scores(batch.filter(pa.array(found)), value >> 1, value & 1)

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(~lookup(batch)[0])) if len(known.value[0]) else batch

    def score_joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _scores(batch, batch.column("links").to_numpy(), batch.column("best").to_numpy(zero_copy_only=False).astype(np.int64))

    held = postings.select("span", _pair_key().alias("pair"), "planes")
    parts = [held.mapInArrow(score_common, SCORE_SCHEMA)] if len(pairs) else []
    if not parts or keyed.count() > len(pairs):
        rest = held.mapInArrow(others, held.schema).join(counts.select(_pair_key().alias("pair"), "links", "best"), "pair")
        parts.append(rest.select("span", "planes", "links", "best").mapInArrow(score_joined, SCORE_SCHEMA))
    return (reduce(DataFrame.unionAll, parts).groupBy("span", "place")
            .agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))


def _pair_key() -> Column:
    return F.shiftleft(F.col("a").cast("bigint"), 32).bitwiseOR(F.col("b").cast("bigint"))


def _scores(held: pa.RecordBatch, links: np.ndarray, best: np.ndarray) -> pa.RecordBatch:
    """What the bitmaps of some pairs, with the counts of each, add to the scores of their documents."""
    lists = held.column("planes")
    size = lists.value_lengths().to_numpy()
    row, plane = np.repeat(np.arange(len(size)), size), ranges(np.zeros(len(size), np.int64), size)
    words, span = lists.flatten().to_numpy().view(np.uint64), held.column("span").to_numpy()[row]
    begins = np.flatnonzero(np.diff(span, prepend=-1))
    n_best, count_sum = np.zeros((2, len(begins), SPAN), np.int64)
    for place in range(SPAN if len(begins) else 0):
        times = (words >> np.uint64(place) & np.uint64(1)).astype(np.int64) << plane
        n_best[:, place] = np.add.reduceat(times * best[row], begins)
        count_sum[:, place] = np.add.reduceat(times * links[row], begins)
    run, place = np.nonzero(count_sum)
    return pa.RecordBatch.from_arrays([pa.array(span[begins][run]), pa.array(place.astype(np.int32)), pa.array(n_best[run, place]),
                                       pa.array(count_sum[run, place])], ["span", "place", "n_best", "count_sum"])
