"""One master contact list from the lists of all jobs and firms.

Two rows are the same person when a firm lists them under the same name, or
when a number that is not blocked has them under names that sound alike; and so
are all rows that such links connect. Every group of alike rows is stood for by
its first row, so a group costs one link for each row and never its pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineproof.functions.companies import clean_company_id
from lineproof.functions.phones import PENDING, number_key
from lineproof.functions.phonetic import phonetic_key_udf
from lineproof.operators import staging as S
from lineproof.plans.verify import store


def person_keys(contacts: DataFrame, dial_plan: DataFrame, blocked: DataFrame, firms: DataFrame) -> DataFrame:
    """Contact rows with ``same_name`` and ``same_sound``; rows of one person share one of them.

    A row that cannot be linked has a key of its own, so that keys spread evenly.
    """
    own = F.concat(F.lit("row "), F.col("row_no"))
    rows = (S.standardize_names(S.canonical_phones(contacts.select("row_no", "source_id", "co_id", "full_name", "line"), dial_plan))
            .select("row_no", "source_id", "first_name", "last_name", F.coalesce(clean_company_id(F.col("co_id")), own).alias("co_id"),
                    F.coalesce(F.when(F.col("phone_status") == PENDING, number_key(F.col("line"))), own).alias("phone_key"),
                    phonetic_key_udf(F.col("first_name")).alias("k_first"), phonetic_key_udf(F.col("last_name")).alias("k_last")))
    known = firms.select(F.col("firm_id").cast("string").alias("co_id"), F.lit(True).alias("known")).distinct()
    listed = S.distinct_blacklist(blocked).select(F.col("number_key").alias("phone_key"), F.lit(True).alias("listed"))
    named = F.col("first_name").isNotNull() & F.col("last_name").isNotNull()
    heard = F.col("k_first").isNotNull() & F.col("k_last").isNotNull() & F.col("listed").isNull() & ~F.col("phone_key").startswith("row ")
    return (rows.join(known, "co_id", "left").join(listed, "phone_key", "left")
            .select("row_no", "source_id", "first_name", "last_name",
                    F.when(named & F.col("known"), F.concat_ws("\n", "co_id", F.lower("first_name"), F.lower("last_name")))
                    .otherwise(own).alias("same_name"),
                    F.when(named & heard, F.concat_ws("\n", "phone_key", "k_first", "k_last")).otherwise(own).alias("same_sound")))


def smallest_linked(links: DataFrame, out_dir: str) -> DataFrame:
    """``(vertex, least)``: the smallest vertex that the ``links`` (a, b) lead to from each vertex but that one.

    Every round links the larger neighbours of a vertex to its smallest one,
    then the smaller ones likewise, until nothing changes. Rounds grow with the
    logarithm of the longest chain.
    """
    links, before, turn = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), None, 0
    while True:
        links = store(links.where("a <> b").distinct(), f"{out_dir}/links-{turn}", None)
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return links.select(F.col("a").alias("vertex"), F.col("b").alias("least"))
        both = links.union(links.select("b", "a"))
        least = store(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")), f"{out_dir}/all-{turn}", None)
        larger = store(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct(),
                       f"{out_dir}/larger-{turn}", None)
        least = store(larger.groupBy("a").agg(F.min("b").alias("least")), f"{out_dir}/smaller-{turn}", None)
        links = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least)
        before, turn = state, turn + 1


def link_people(contacts: DataFrame, dial_plan: DataFrame, blocked: DataFrame, firms: DataFrame, out_dir: str) -> DataFrame:
    """``(row_no, person_id)`` of every contact row; a person's id is their smallest row number.

    Stores the master list below ``out_dir``: for each person the name as
    first listed, and how many rows and jobs hold them.
    """
    rows = store(person_keys(contacts, dial_plan, blocked, firms), f"{out_dir}/keys", None)
    for key, first in (("same_name", "a"), ("same_sound", "b")):
        firsts = store(rows.groupBy(key).agg(F.min("row_no").alias(first)), f"{out_dir}/{key}", None)
        rows = rows.join(firsts, key)
    rows = store(rows.drop("same_name", "same_sound"), f"{out_dir}/firsts", None)
    people = rows.join(smallest_linked(rows.select("a", "b"), out_dir), F.col("a") == F.col("vertex"), "left")
    people = store(people.select("row_no", "source_id", "first_name", "last_name", F.coalesce("least", "a").alias("person_id")),
                   f"{out_dir}/people", None)
    first = F.min(F.struct("row_no", "first_name", "last_name")).alias("first")
    per_job = people.groupBy("person_id", "source_id").agg(first, F.count(F.lit(1)).alias("contacts"))
    store(per_job.groupBy("person_id").agg(F.min("first").alias("first"), F.sum("contacts").alias("contacts"), F.count(F.lit(1)).alias("jobs"))
          .select("person_id", "first.first_name", "first.last_name", "contacts", "jobs"), f"{out_dir}/master", None)
    return people.select("row_no", "person_id")
