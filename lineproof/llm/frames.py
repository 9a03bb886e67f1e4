"""Helpers shared by the corpus operators: stored tables, id remainders, row filters, global order."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lineproof.llm.words import pieces
from lineproof.session import new_work_dir


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back with the same schema.

    Cuts the lineage, so the loss of an executor never repeats earlier steps,
    and gives both sides of a later join an exchange that adaptive execution
    can split when a key is hot.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def id_remainder(doc_id: Column, divisor: int) -> Column:
    """crc32 of the id as text, modulo ``divisor``; a null id counts as the empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % divisor


def keep_rows(docs: DataFrame, kept: DataFrame, text_key: str, key: Callable[[Column], Column]) -> DataFrame:
    """The rows of ``docs`` that ``kept`` names, one for each, with all their columns.

    ``kept`` has doc_id, a digest of the text in the column ``text_key`` that
    ``key`` computes, and rows: how many rows of ``docs`` share both.
    """
    named = kept.select(F.col("doc_id").alias("kept_id"), F.col(text_key).alias("kept_text"), F.col("rows").alias("kept_rows"))
    tagged = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                         F.col("doc_id").alias("row_id"), key(F.coalesce("text", F.lit(""))).alias("row_text"))
    found = tagged.join(named.hint("shuffle_hash"),
                        F.col("row_id").eqNullSafe(F.col("kept_id")) & (F.col("row_text") == F.col("kept_text")))
    if not named.where("kept_rows > 1").isEmpty():
        first = found.where("kept_rows > 1").dropDuplicates(["row_id", "row_text"])
        found = found.where("kept_rows = 1").unionByName(first)
    return found.select("row.*")


def in_global_order(df: DataFrame, order: list[str], size: str, purpose: str) -> DataFrame:
    """Sort ``df`` by ``order`` and add what stands before each row in the whole table.

    Adds ``rows_before``, ``size_before`` (the sum of ``size`` over all
    earlier rows) and ``size_total`` (over all rows). The table is range-partitioned and stored once; each stored
    partition is summed, the few totals are summed up in order, and a running
    sum inside the partition gives the rest. No step brings rows of different
    partitions together.
    """
    ordered = store(df.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), purpose)
    return with_rows_before(ordered, order, size)


def with_rows_before(ordered: DataFrame, order: list[str], size: str, sizes: DataFrame | None = None) -> DataFrame:
    """The columns of ``in_global_order`` for a stored table whose column ``part`` rises with ``order``.

    ``sizes``: the same rows' part and size, where reading them alone is cheaper.
    """
    totals = (ordered if sizes is None else sizes).groupBy("part").agg(F.count(F.lit(1)).alias("part_rows"), F.sum(size).alias("part_size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    everything = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = totals.select("part", F.coalesce(F.sum("part_rows").over(earlier), F.lit(0)).alias("rows_offset"),
                            F.coalesce(F.sum("part_size").over(earlier), F.lit(0)).alias("size_offset"),
                            F.sum("part_size").over(everything).alias("size_total"))
    within = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    counted = (ordered
               .withColumn("rows_before", F.count(F.lit(1)).over(within))
               .withColumn("size_before", F.coalesce(F.sum(size).over(within), F.lit(0))))
    return (counted.join(F.broadcast(offsets), "part")
            .withColumn("rows_before", F.col("rows_before") + F.col("rows_offset"))
            .withColumn("size_before", F.col("size_before") + F.col("size_offset"))
            .drop("part", "rows_offset", "size_offset"))


def most_frequent(counts: DataFrame, key: str, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and counts (column ``n``) of at most ``most`` of the most frequent rows, by ascending hash.

    The least count to take is read off a histogram of the counts' magnitudes, so nothing is sorted or ranked.
    """
    size = F.floor(F.log2("n") * 8)
    histogram = counts.where("n > 0").groupBy(size.alias("size")).agg(F.count(F.lit(1)).alias("rows")).collect()
    taken, least = 0, None
    for row in sorted(histogram, key=lambda r: -r["size"]):
        taken += row.rows
        if taken > most:
            break
        least = row["size"]
    chosen = counts.where(F.lit(False) if least is None else size >= least).select(key, "n").toPandas()
    hashes = chosen[key].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], chosen["n"].to_numpy(np.int64)[order]


def annotate(docs: DataFrame, compute: Callable[[pa.Array], list[pa.Array]], added: str,
             carry: list[str] | None = None) -> DataFrame:
    """Add columns that ``compute`` derives from the texts, without moving any row.

    Returns ``row``, a struct of the ``carry`` columns (all when None), so that
    no name in ``docs`` can clash, and the ``added`` columns. ``compute`` gets
    some megabytes of texts at a time, with nulls as empty texts.
    """
    names = docs.columns if carry is None else carry
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"),
                         F.coalesce(F.col("text"), F.lit("")).alias("text"))
    schema = StructType([packed.schema["row"], *StructType.fromDDL(added)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            yield pa.RecordBatch.from_arrays([batch.column(0), *compute(batch.column(1))], schema.fieldNames())

    return packed.mapInArrow(run, schema)
