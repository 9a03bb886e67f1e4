"""Connected components of a large graph, by alternating star contractions.

Each round replaces links by links to smaller neighbours, first from larger
and then from smaller vertices, until every vertex is linked to the smallest
of its component only. Between rounds each task joins up a bounded number of
links by itself, which leaves few rounds to do, and none when one task can hold
all. The number of rounds grows with the logarithm of the longest chain, and no
vertex's neighbours are ever gathered in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineproof.llm.frames import store

TASK_LINKS = 2_000_000  # links that one task joins up, on average; 32 MB


def connected_components(links: DataFrame) -> DataFrame:
    """vertex and component (its smallest vertex) of every vertex in ``links`` (a, b); links to itself are ignored."""
    links, tasks = _contracted(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while tasks > 1 and not _all_stars(links):
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _towards_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links, _ = _contracted(larger)
        smaller = _towards_smallest(links)
        links, tasks = _contracted(smaller.select(F.col("b").alias("a"), F.col("least").alias("b"))
                                   .union(smaller.select("a", F.col("least").alias("b"))))
    roots = links.select(F.col("b").alias("vertex"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("vertex"), F.col("b").alias("component")).union(roots)


def _contracted(links: DataFrame) -> tuple[DataFrame, int]:
    """The links after every task has replaced its share by a star for each group that they form, stored; and the tasks."""
    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(batch.column(0).to_numpy(), batch.column(1).to_numpy()) for batch in batches]
        if held:
            vertex, least = local_groups(*map(np.concatenate, zip(*held)))
            some = vertex != least
            yield pa.RecordBatch.from_arrays([pa.array(vertex[some]), pa.array(least[some])], ["a", "b"])

    distinct = store(links.where("a <> b").distinct(), "links")
    tasks = -(-distinct.count() // TASK_LINKS) or 1
    return store(distinct.coalesce(tasks).mapInArrow(contract, "a bigint, b bigint"), "links"), tasks


def local_groups(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every vertex of the given links and the smallest that they join it to."""
    ids, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[:len(a)], ends[len(a):]
    least = np.arange(len(ids))
    while len(a):
        low = np.minimum(least[a], least[b])
        np.minimum.at(least, least[a], low)
        np.minimum.at(least, least[b], low)
        while (least[least] != least).any():
            least = least[least]
        apart = least[a] != least[b]
        a, b = a[apart], b[apart]
    return ids, ids[least]


def _towards_smallest(links: DataFrame) -> DataFrame:
    """Each link with the smallest of its first end and all neighbours of that."""
    smallest = store(links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")), "smallest")
    return links.join(smallest, "a")


def _all_stars(links: DataFrame) -> bool:
    """True when every vertex either has one link, to a smaller vertex, or is linked from larger ones only."""
    ends = links.select(F.col("a").alias("vertex"), F.lit(1).alias("down"), F.lit(0).alias("up")).union(
        links.select("b", F.lit(0), F.lit(1)))
    return (ends.groupBy("vertex").agg(F.sum("down").alias("down"), F.max("up").alias("up"))
            .where("down + up > 1").isEmpty())
