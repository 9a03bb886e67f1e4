"""Token ids in ORC files, one row for each document, in id order.

ORC keeps integers run-length encoded in stripes that can be read in parallel.
Row indexes and a Bloom filter on the document id let a reader skip the
stripes and row groups that cannot hold a wanted document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineproof.llm.frames import with_rows_before
from lineproof.llm.word_pieces import WordPieces, per_text
from lineproof.llm.words import pieces

FILE_SCHEMA = "part int, doc_id bigint, text_hash bigint, n_tokens bigint, ids array<int>"
DIGEST_SCHEMA = "part int, doc_id bigint, text_hash bigint, n_tokens bigint, ids_crc32 bigint"
END_ID = 1


@lru_cache(maxsize=2)
def _word_table(tokenizer_path: str) -> WordPieces:
    """One table of word ids for each Python worker."""
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path)

    def encode(words: list[str]) -> list[list[int]]:
        return [e.ids for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    return WordPieces(encode)


def encode_texts(texts: list[str], tokenizer_path: str, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each text's ids begin and all ids, ``end_id`` after each text.

    The tokenizer must treat a space and a line feed alike and never join
    characters across one, as tokenizers that drop white space do.
    """
    words, before = [], [0]
    for text in texts:
        words += text.replace("\n", " ").split(" ")
        before.append(len(words))
    table = _word_table(tokenizer_path)
    ids, counts = table.pieces(table.entries(words))
    starts = per_text(counts, np.array(before))
    return starts + np.arange(len(starts)), np.insert(ids, starts[1:], end_id)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = END_ID) -> None:
    """Encode every whole text and write the ids as ORC files below ``path``, in ascending doc_id order.

    Each task encodes one range of ids, so files can be written and rewritten
    independently. Null and empty texts have only the end id; rows with the
    same id stand next to each other, ordered by a hash of their text; null
    ids come first; other columns are ignored.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            part, doc_id, text_hash, texts = batch.columns
            starts, ids = encode_texts(texts.to_pylist(), tokenizer_path, end_id)
            yield pa.RecordBatch.from_arrays(
                [part, doc_id, text_hash, pa.array(np.diff(starts)), pa.ListArray.from_arrays(starts.astype(np.int32), ids)],
                ["part", "doc_id", "text_hash", "n_tokens", "ids"])

    ordered = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
               .withColumn("text_hash", F.xxhash64("text"))
               .repartitionByRange("doc_id", "text_hash").sortWithinPartitions("doc_id", "text_hash"))
    (ordered.select(F.spark_partition_id().alias("part"), "doc_id", "text_hash", "text")
     .mapInArrow(encode, FILE_SCHEMA)
     .write.option("orc.bloom.filter.columns", "doc_id").option("compression", "zstd").orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents; a filter on doc_id reads only the stripes and row groups that may hold it."""
    return spark.read.schema(FILE_SCHEMA).orc(path)


def token_positions(stored: DataFrame) -> DataFrame:
    """For each stored document: doc_id, start (ids of all documents before it), n_tokens and the crc32 of its ids.

    The crc32 is taken over the ids as little-endian unsigned 32-bit integers.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(4)
            data = memoryview(ids.flatten().to_numpy(zero_copy_only=False).astype("<u4").tobytes())
            edges = (np.concatenate([[0], np.cumsum(ids.value_lengths().to_numpy())]) * 4).tolist()
            crc = [zlib.crc32(data[a:b]) for a, b in zip(edges, edges[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(crc, pa.int64())],
                                             ["part", "doc_id", "text_hash", "n_tokens", "ids_crc32"])

    digests = stored.mapInArrow(digest, DIGEST_SCHEMA)
    totals = stored.select("part", "n_tokens")
    placed = with_rows_before(digests, ["doc_id", "text_hash"], "n_tokens", totals)
    return placed.select("doc_id", F.col("size_before").alias("start"), "n_tokens", "ids_crc32")
