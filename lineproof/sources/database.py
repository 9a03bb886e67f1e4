"""Stored tables read in parallel ranges of a numeric key.

``read_jdbc_ranges`` reads a table of a JDBC database: it first asks the
database for the key's bounds, then lets Spark issue one range query per
partition (rows with a NULL key go to the first range), so every stored row
is read exactly once and the ranges load in parallel.

``store_ranged_table`` and ``read_stored_table`` do the same with a table of
the session catalog: the rows are written range-partitioned and sorted by the
key, so each file holds one key range and the scan splits by file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_jdbc_ranges(spark: SparkSession, url: str, table: str, column: str, partitions: int,
                     properties: dict[str, str] | None = None) -> DataFrame:
    """All rows of ``table``, read as ``partitions`` ranges of the integer ``column``."""
    props = dict(properties or {})
    bounds = spark.read.jdbc(url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds",
                             properties=props).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=column, lowerBound=int(bounds["lo"]),
                           upperBound=int(bounds["hi"]) + 1, numPartitions=partitions, properties=props)


def store_ranged_table(df: DataFrame, name: str, path: str, column: str, partitions: int) -> None:
    """Save ``df`` as catalog table ``name`` at ``path``, one key range per file."""
    (df.repartitionByRange(partitions, F.col(column)).sortWithinPartitions(column)
     .write.mode("overwrite").option("path", path).saveAsTable(name))


def read_stored_table(spark: SparkSession, name: str) -> DataFrame:
    """A catalog table with its declared types."""
    return spark.read.table(name)
