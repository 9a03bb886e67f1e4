"""Contiguous shards of near-equal byte size.

Documents are put in id order, the bytes before each one are summed over the
whole table from per-partition totals, and the order is cut at equal targets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineproof.llm.frames import in_global_order


def balanced_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Assign every document to one of ``shards`` contiguous shards of near-equal bytes.

    Returns doc_id, size (UTF-8 bytes of the text plus one), text_crc32, shard
    and slot (position in the shard, gapless from 0). A document belongs to
    the shard that holds its middle byte, so shard sizes differ from the equal
    share by at most the size of one document. Null texts count as empty, null
    ids come first, repeated rows each get a place of their own, and an empty
    table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sizes = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = in_global_order(sizes, ["doc_id", "text_crc32", "size"], "size", "shards")
    placed = placed.withColumn("shard", F.expr(f"(2 * size_before + size) * {shards} div (2 * size_total)").cast("int"))
    firsts = placed.groupBy("shard").agg(F.min("rows_before").alias("shard_start"))
    return (placed.join(F.broadcast(firsts), "shard")
            .select("doc_id", "size", "text_crc32", "shard", (F.col("rows_before") - F.col("shard_start")).alias("slot")))

