"""Known company names and the company tier's two tests.

Names come from the firm master and its aliases. The tests run on the
distinct ``(co_id, owner_name)`` pairs of the classifiable rows, joined to
the names of that firm only (an equi-join on the firm id, with the substring
test as a residual filter), and the verdicts are joined back to the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineproof.functions.companies import exact_name_key, loose_name_key


def company_aliases(firms: DataFrame, aliases: DataFrame) -> DataFrame:
    """Distinct ``(firm_id, company_name)`` pairs of official names and aliases."""
    official = firms.select("firm_id", F.col("name").alias("company_name"))
    other = aliases.select("firm_id", F.col("alias").alias("company_name"))
    return (official.unionByName(other)
            .where(F.col("company_name").isNotNull() & F.col("firm_id").isNotNull())
            .distinct())


def company_name_keys(firms: DataFrame, aliases: DataFrame) -> DataFrame:
    """Each known name with its exact and loose comparison keys."""
    names = company_aliases(firms, aliases)
    return names.select("firm_id", "company_name",
                        exact_name_key(F.col("company_name")).alias("exact_key"),
                        loose_name_key(F.col("company_name")).alias("loose_key"))


def with_verdicts(rows: DataFrame, firms: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add ``exact_match`` and ``contains_match`` to rows with ``row_no``, ``co_id`` and ``n_owner_name``.

    Rows meet their pair's verdict on a key of its own, so both sides are
    shuffled for the join and a firm and owner that very many rows share can
    be split over tasks. Rows without a firm or an owner match nothing and
    are spread evenly.
    """
    pair = F.concat(F.length("co_id").cast("string"), F.lit(" "), F.col("co_id"), F.col("n_owner_name"))
    verdicts = (company_verdicts(rows.select("co_id", F.col("n_owner_name").alias("owner_name")), firms, aliases)
                .withColumnRenamed("owner_name", "n_owner_name"))
    return (rows.withColumn("_pair", F.coalesce(pair, F.concat(F.lit("none "), F.col("row_no"))))
            .join(verdicts.select(pair.alias("_pair"), "exact_match", "contains_match"), "_pair", "left").drop("_pair")
            .withColumn("exact_match", F.coalesce("exact_match", F.lit(False)))
            .withColumn("contains_match", F.coalesce("contains_match", F.lit(False))))


def company_verdicts(rows: DataFrame, firms: DataFrame, aliases: DataFrame) -> DataFrame:
    """``(co_id, owner_name, exact_match, contains_match)`` per distinct pair with a hit.

    ``rows`` needs cleaned ``co_id`` and normalised ``owner_name``. The join
    has a key of its own, so that its partitions cannot serve the grouping
    behind it: a firm with very many pairs can then be split.
    """
    pairs = (rows.select("co_id", "owner_name")
             .where(F.col("co_id").isNotNull() & F.col("owner_name").isNotNull())
             .distinct()
             .withColumn("_ek", exact_name_key(F.col("owner_name")))
             .withColumn("_lk", loose_name_key(F.col("owner_name"))))
    names = (company_name_keys(firms, aliases)
             .select(F.concat(F.lit("firm "), F.col("firm_id").cast("string")).alias("_firm"), "exact_key", "loose_key"))
    hits = (pairs.withColumn("_firm", F.concat(F.lit("firm "), F.col("co_id"))).join(names, "_firm", "inner")
            .select("co_id", "owner_name",
                    ((F.col("_ek") != "") & (F.col("_ek") == F.col("exact_key"))).alias("_exact"),
                    ((F.col("_lk") != "") & F.col("loose_key").contains(F.col("_lk"))).alias("_contains"))
            .where(F.col("_exact") | F.col("_contains")))
    return (hits.groupBy("co_id", "owner_name")
            .agg(F.bool_or("_exact").alias("exact_match"), F.bool_or("_contains").alias("contains_match")))
