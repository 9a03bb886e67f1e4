"""The best-scoring vectors for each query vector, exactly.

Queries and candidates are dealt into blocks of bounded size, and each pair of
blocks is one cell of a grid that a single task can work on. Inside a cell the
scores of a tile of queries and candidates are one matrix product, of which
only the best of each row are kept. Every query thus gets one short list from
each block of candidates, and the lists are merged over a tree, a few at a time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUERY_BLOCK, CANDIDATE_BLOCK = 65_536, 32_768  # vectors in a block, on average
TILE = 2_048  # queries and candidates in one matrix product
FAN_IN = 16  # lists merged at once
WHOLE = 2**53  # from here on every double is a whole number
EXACT = 2**51  # below it doubles hold all sums exactly, and longs a score with a position in the tile
MOST_TASKS = 10_000
LISTS = "query_id bigint, block bigint, best array<struct<minus: bigint, vec_id: bigint>>"


def whole_vectors(rows: DataFrame, vector: Column, scale: float) -> DataFrame:
    """``rows`` with ``vector``: floor(scale * x) for each component, as doubles.

    Rows without a vector, or with a component that is null or not finite, are left out.
    """
    def rounded(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return F.when(F.abs(scaled) < WHOLE, F.floor(scaled).cast("double")).otherwise(scaled)  # larger ones are whole

    finite = lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    return rows.withColumn("vector", F.transform(vector, rounded)).where(F.forall("vector", finite))


def best_matches(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """The ``k`` candidates with the highest inner product for every query.

    ``queries`` has query_id and ``candidates`` vec_id, both vector: whole
    numbers, as ``whole_vectors`` gives them. Returns query_id, rank (from 1),
    vec_id and score; equal scores go to the smaller vec_id, and a query with
    fewer than ``k`` candidates lists all. A row with the query's own id is no
    candidate for it. Only vectors of equal length are compared. Rows with a
    null id take no part; of query rows with the same id the largest vector
    counts; a repeated candidate row is listed as often as it occurs. Scores
    beyond 64 bits are held at the ends of that range.
    """
    queries = queries.where("query_id IS NOT NULL").groupBy("query_id").agg(F.max("vector").alias("vector"))
    candidates = candidates.where("vec_id IS NOT NULL").select("vec_id", "vector")
    query_blocks = -(-queries.count() // QUERY_BLOCK) or 1
    blocks = -(-candidates.count() // CANDIDATE_BLOCK) or 1
    cell = ["query_block", "block", "length"]
    tasks = min(query_blocks * blocks, MOST_TASKS)

    def dealt(rows: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return rows.select("*", F.size("vector").alias("length"),
                           F.pmod(F.xxhash64(rows.columns[0]), F.lit(own_blocks)).alias(own),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long"))).alias(other)
                           ).repartition(tasks, *cell)

    def search(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        return best_in_cell(left, right, key[1].as_py(), key[2].as_py(), k)

    lists = (dealt(queries, "query_block", query_blocks, "block", blocks).groupBy(*cell)
             .cogroup(dealt(candidates, "block", blocks, "query_block", query_blocks).groupBy(*cell))
             .applyInArrow(search, LISTS))
    while blocks > 1:
        lists = (lists.groupBy("query_id", F.floor(F.col("block") / FAN_IN).alias("block"))
                 .agg(F.slice(F.array_sort(F.flatten(F.collect_list("best"))), 1, k).alias("best")))
        blocks = -(-blocks // FAN_IN)
    return (lists.select("query_id", F.posexplode("best").alias("place", "match"))
            .select("query_id", (F.col("place") + 1).alias("rank"), "match.vec_id", (-F.col("match.minus")).alias("score")))


def best_in_cell(queries: pa.Table, candidates: pa.Table, block: int, length: int, k: int) -> pa.Table:
    """The best list of each query among the candidates of one block, best first, as rows of ``LISTS``."""
    query_ids, left = _matrix(queries, "query_id", length)
    ids, right = _matrix(candidates, "vec_id", length)
    order = np.argsort(ids, kind="stable")  # the earlier of two equal scores then has the smaller id
    ids, right = ids[order], right[order]
    most = length * int(np.abs(left).max(initial=0)) * int(np.abs(right).max(initial=0)) + 1
    kind = np.int64 if most < EXACT else object
    if kind is object:
        left, right = (np.frompyfunc(int, 1, 1)(x) for x in (left, right))
    found = [np.zeros(0, np.int64)] * 3  # row of the query, score, id
    for q in range(0, len(left), TILE):
        tops = []
        for c in range(0, len(right), TILE):
            own = ids[c:c + TILE]
            scores = (left[q:q + TILE] @ right[c:c + TILE].T).astype(kind)
            scores[query_ids[q:q + TILE, None] == own] = -most  # below every real score
            tops.append(_best_of_tile(scores, own, k))
        if tops:
            scores, matches = (np.concatenate(x, axis=1) for x in zip(*tops))
            best = np.lexsort((matches, -scores), axis=1)[:, :k]
            scores, matches = (np.take_along_axis(x, best, axis=1) for x in (scores, matches))
            row, place = np.nonzero(scores > -most)
            found = [np.concatenate(x) for x in zip(found, (row + q, scores[row, place], matches[row, place]))]
    rows, scores, matches = found
    minus = np.clip(-scores, -2**63 + 1, 2**63 - 1).astype(np.int64)
    ends = np.searchsorted(rows, np.arange(len(left) + 1)).astype(np.int32)
    pairs = pa.StructArray.from_arrays([pa.array(minus), pa.array(matches.astype(np.int64))], ["minus", "vec_id"])
    return pa.table({"query_id": query_ids, "block": np.full(len(left), block), "best": pa.ListArray.from_arrays(ends, pairs)})


def _matrix(rows: pa.Table, name: str, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids and the vectors of a block."""
    values = rows["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return rows[name].to_numpy().astype(np.int64), values.reshape(rows.num_rows, length)


def _best_of_tile(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores of each row with their ids; of equal ones those that come first."""
    n = len(ids)
    ordered = scores * n + np.arange(n - 1, -1, -1)  # all different
    if n > k:
        ordered = np.partition(ordered, n - k, axis=1)[:, n - k:]
    return ordered // n, ids[(n - 1 - ordered % n).astype(np.int64)]
