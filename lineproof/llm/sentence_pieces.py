"""SentencePiece encoding that keeps the source position of every piece, and decoding.

A text is first normalised: at each position the longest entry of the model's
compiled character map is replaced, and every normalised byte remembers the
source byte it came from. The model's pieces are then laid over the
normalised text and projected back, so that each token has its byte span in
the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from lineproof.llm.word_pieces import WordPieces, per_text, ranges
from lineproof.llm.words import pieces

SPACE_MARK = "▁"
ENCODED_SCHEMA = "doc_id bigint, ids array<int>, span_start array<int>, span_end array<int>, decoded string"

_SEGMENT = re.compile(" +[^ ]*")
_BYTE_PIECE, _UNKNOWN = 6, 2  # piece types in the model file


class CharacterMap:
    """The compiled character map of a model: a double-array trie from source bytes to replacements."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little") if compiled else 0
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if size else []
        self.replacements = compiled[4 + size:]

    def longest(self, source: bytes, at: int) -> tuple[int, bytes]:
        """Length of the longest entry that begins at ``at`` and its replacement; length 0 when none does."""
        if not self.units:
            return 0, b""
        length, value = 0, 0
        unit = self.units[0]
        node = _child_offset(unit)
        for i in range(at, len(source)):
            node ^= source[i]
            unit = self.units[node]
            if unit & 0x800000FF != source[i]:
                break
            node ^= _child_offset(unit)
            if unit >> 8 & 1:
                length, value = i + 1 - at, self.units[node] & 0x7FFFFFFF
        return length, self.replacements[value:self.replacements.index(b"\0", value)] if length else b""

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text and the source byte offset of each of its bytes, with the source length at the end."""
        source = text.encode()
        out, origin, at = bytearray(), [], 0
        while at < len(source):
            length, new = self.longest(source, at)
            if not length:
                length = 1 + (source[at] >= 0xC0) + (source[at] >= 0xE0) + (source[at] >= 0xF0)
                new = source[at:at + length]
                origin.extend(range(at, at + length))
            else:
                origin.extend([at] * len(new))
            out += new
            at += length
        return out.decode(), np.array([*origin, len(source)], np.int64)


def _child_offset(unit: int) -> int:
    return unit >> 10 << ((unit & 0x200) >> 6)


class _DecodedPieces(WordPieces):
    """Also keeps each word's decoded text and the normalised bytes that each of its ids covers."""

    def __init__(self, encoder: "SpanEncoder"):
        self.encoder = encoder
        super().__init__(encoder.encode_segments)

    def clear(self) -> None:
        super().clear()
        self.decoded: list[str] = []
        self.length = np.zeros(0, np.int32)

    def added(self, words: list[str], ids: list[list[int]], joined: np.ndarray) -> None:
        self.decoded += self.encoder.model.decode(ids) if ids else []
        lengths = self.encoder.piece_bytes[joined]
        if np.isin(joined, self.encoder.unknown).any():
            lengths = np.array([n for w, x in zip(words, ids) for n in self.encoder.piece_lengths(w, x)], np.int32)
        self.length = np.concatenate([self.length, lengths])


class SpanEncoder:
    """Encodes texts exactly as the library does, with byte spans, and decodes them again."""

    def __init__(self, model_path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        spec = model_pb2.ModelProto()
        spec.ParseFromString(self.model.serialized_model_proto())
        rules = spec.normalizer_spec
        if rules.remove_extra_whitespaces or not (rules.add_dummy_prefix and rules.escape_whitespaces):
            raise ValueError("only models that keep all white space and mark word beginnings are supported")
        inner = [p.piece for p in spec.pieces if SPACE_MARK in p.piece.lstrip(SPACE_MARK)]
        if inner:
            raise ValueError(f"pieces that reach over a space are not supported: {inner[:3]}")
        self.characters = CharacterMap(rules.precompiled_charsmap)
        self.piece_bytes = np.array([1 if p.type == _BYTE_PIECE else len(p.piece.replace(SPACE_MARK, " ").encode())
                                     for p in spec.pieces], np.int32)
        self.unknown = [i for i, p in enumerate(spec.pieces) if p.type == _UNKNOWN]
        self.lone_space = self.model.encode(" a")[:1] if self.model.piece_to_id(SPACE_MARK) in self.unknown else [
            self.model.piece_to_id(SPACE_MARK)]
        self.table = _DecodedPieces(self)

    def encode_segments(self, segments: list[str]) -> list[list[int]]:
        """Ids of segments: a space, which the library adds itself, and what follows up to the next word."""
        return [ids if s else self.lone_space for s, ids in zip(segments, self.model.encode(segments, num_threads=1))]

    def piece_lengths(self, segment: str, ids: list[int]) -> list[int]:
        """Normalised bytes that each id covers, the segment's own space included.

        Neighbouring unknown characters share one id, which covers what lies up to the next known piece.
        """
        spans = self.model.encode(segment, out_type="immutable_proto").pieces
        if [p.id for p in spans] != ids:  # a lone space
            return [1] * len(ids)
        marks = [len((" " + segment)[:1 + p.end].encode()) for p in spans]
        return [end - begin for begin, end in zip([0, *marks], marks)]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[str]]:
        """Where each text's ids begin, the ids, their span starts and ends in source bytes, and the decoded texts."""
        segments, before, origins = [], [0], {}
        for k, text in enumerate(texts):
            if self.characters.units or SPACE_MARK in text:
                text, origins[k] = self.characters.normalise(text)
                if SPACE_MARK in text:
                    text, origins[k] = _marks_as_spaces(text, origins[k])
            if not text:
                pass
            elif "  " in text or text[0] == " " or text[-1] == " ":
                segments += [s[1:] for s in _SEGMENT.findall(" " + text)]
            else:
                segments += text.split(" ")
            before.append(len(segments))
        entries = self.table.entries(segments)
        ids, counts = self.table.pieces(entries)
        starts = per_text(counts, np.array(before))
        lengths = self.table.length[ranges(self.table.start[entries], counts)]
        ends = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
        # The library puts a space before the first word, so positions in the source are one less.
        base = np.repeat(ends[starts[:-1]] + 1, np.diff(starts))
        span_start, span_end = np.maximum(ends[:-1] - base, 0), ends[1:] - base
        for k, origin in origins.items():
            own = slice(starts[k], starts[k + 1])
            span_start[own], span_end[own] = origin[span_start[own]], origin[span_end[own]]
        words, decoded = entries.tolist(), self.table.decoded
        texts_again = [" ".join([decoded[e] for e in words[a:b]]) for a, b in zip(before, before[1:])]
        return starts, ids, span_start, span_end, texts_again


def _marks_as_spaces(text: str, origin: np.ndarray) -> tuple[str, np.ndarray]:
    """The model reads a space mark in a text as a space: one byte instead of three."""
    data = np.frombuffer(text.encode(), np.uint8)
    mark = np.frombuffer(SPACE_MARK.encode(), np.uint8)
    at = np.flatnonzero((data[:-2] == mark[0]) & (data[1:-1] == mark[1]) & (data[2:] == mark[2]))
    keep = np.ones(len(data) + 1, bool)
    keep[at + 1] = keep[at + 2] = False
    return text.replace(SPACE_MARK, " "), origin[keep]


@lru_cache(maxsize=2)
def encoder(model_path: str) -> SpanEncoder:
    """One encoder for each Python worker; its table of words serves all tasks of the worker."""
    return SpanEncoder(model_path)


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode the whole text of every document and decode it again.

    Returns doc_id, ids, span_start and span_end (the bytes of the text that
    each id stands for; an id for the space added before the first word has an
    empty span) and decoded. Null and empty texts give empty arrays and an
    empty decoded text; repeated rows are encoded each; other columns are
    ignored. ``model_path`` must be readable on every executor.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = encoder(model_path)
        for batch in pieces(batches):
            starts, *values, decoded = spans.encode(batch.column(1).fill_null("").to_pylist())
            lists = [pa.ListArray.from_arrays(starts.astype(np.int32), v.astype(np.int32)) for v in values]
            yield pa.RecordBatch.from_arrays([batch.column(0), *lists, pa.array(decoded, pa.string())],
                                             ["doc_id", "ids", "span_start", "span_end", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(encode, ENCODED_SCHEMA)
