"""Exact duplicates found by comparing chunk recipes instead of texts.

Each text is cut into chunks where a rolling hash of its bytes says so, which
makes long passages that texts share fall into the same chunks. A document is
then only the ordered list of its chunks' identifiers, and equal lists are
equal texts. Texts are read once and never shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineproof.llm.frames import store
from lineproof.llm.words import pieces, powers_of, text_bytes

WINDOW = 48  # bytes that decide on a cut
SHORTEST, USUAL = 2_048, 8_192  # bytes of a chunk; the usual length must be a power of two

_STEP = 0xC2B2AE3D27D4EB4F  # odd
_BYTES = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64)

RECIPE_SCHEMA = "doc_id bigint, text_sha256 string, chunks array<bigint>, checks array<bigint>"
MOST_CLASHES = 10_000


def cut_points(data: np.ndarray) -> np.ndarray:
    """Positions where the hash of the last ``WINDOW`` bytes allows a cut."""
    if len(data) <= SHORTEST:
        return np.zeros(0, np.int64)
    sums = np.cumsum(_BYTES[data] * powers_of(_STEP, len(data)))
    window = (sums[WINDOW:] - sums[:-WINDOW]) * powers_of(pow(_STEP, -1, 2**64), len(data))[:-WINDOW]
    return np.flatnonzero(window >> np.uint64(64 - USUAL.bit_length() + 1) == 0) + WINDOW + 1


def chunk_edges(length: int, cuts: np.ndarray) -> list[int]:
    """Chunk borders of a text: allowed cuts at least ``SHORTEST`` bytes apart, its start and its end."""
    edges = [0]
    for cut in cuts.tolist():
        if cut - edges[-1] >= SHORTEST and cut < length:
            edges.append(cut)
    return [*edges, length] if length else edges


def chunk_recipes(docs: DataFrame) -> DataFrame:
    """doc_id, text_sha256, and for each chunk in order two 64-bit halves of its digest: chunks and checks."""
    def recipes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            data, starts = text_bytes(batch.column(1))
            whole, halves, counts = [], [], []
            for a, b in zip(starts.tolist(), starts[1:].tolist()):
                text = data[a:b]
                edges = chunk_edges(b - a, cut_points(text))
                whole.append(hashlib.sha256(text).hexdigest())
                halves += [hashlib.sha256(text[x:y]).digest()[:16] for x, y in zip(edges, edges[1:])]
                counts.append(len(edges) - 1)
            ids = np.frombuffer(b"".join(halves), "<i8").reshape(-1, 2)
            offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
            lists = [pa.ListArray.from_arrays(offsets, pa.array(np.ascontiguousarray(ids[:, k]))) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(whole), *lists],
                                             ["doc_id", "text_sha256", "chunks", "checks"])

    return docs.select("doc_id", "text").mapInArrow(recipes, RECIPE_SCHEMA)


def verified_recipes(recipes: DataFrame) -> DataFrame:
    """Replace ``chunks`` and ``checks`` by ``recipe``: the chunk identifiers, none of which two contents share.

    An identifier is the first half of a chunk's digest. All occurrences of
    one must agree on the second half; for the few that do not (one pair is
    expected among about six billion different chunks) the second half serves
    as the identifier. Should more than ``MOST_CLASHES`` clash, every recipe
    lists both halves.
    """
    parts = recipes.select(F.explode(F.arrays_zip("chunks", "checks")).alias("c")).select("c.*")
    clashing = (parts.groupBy("chunks").agg(F.min("checks").alias("least"), F.max("checks").alias("most"))
                .where("least < most").select("chunks").limit(MOST_CLASHES + 1).collect())
    recipe = F.col("chunks")
    if len(clashing) > MOST_CLASHES:
        recipe = F.concat("chunks", "checks")
    elif clashing:
        ids = [row.chunks for row in clashing]
        recipe = F.transform(F.arrays_zip("chunks", "checks"),
                             lambda c: F.when(c["chunks"].isin(ids), c["checks"]).otherwise(c["chunks"]))
    return recipes.withColumn("recipe", recipe).drop("chunks", "checks")


def mark_exact_copies(docs: DataFrame) -> DataFrame:
    """For every row the document that stays of its group of equal texts.

    Returns doc_id, keep_id (the largest doc_id of the group), group_size,
    kept, text_sha256 and rows (how many rows share this id and text). Null counts as the empty text. Of rows that share
    both id and text one is kept; a group whose ids are all null keeps one row.
    """
    rows = store(verified_recipes(store(chunk_recipes(docs), "recipes"))
                 .groupBy("doc_id", "text_sha256", "recipe").agg(F.count(F.lit(1)).alias("rows")), "recipe-rows")
    groups = store(rows.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.sum("rows").alias("group_size")),
                   "recipe-groups")
    return (rows.join(groups, "recipe")
            .select("doc_id", "keep_id", "group_size", "text_sha256", "rows",
                    F.explode(F.expr("sequence(1, rows)")).alias("row"))
            .select("doc_id", "keep_id", "group_size",
                    (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("row") == 1)).alias("kept"),
                    "text_sha256", "rows"))
