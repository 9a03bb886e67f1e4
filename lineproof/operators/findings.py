"""What a data team reads off classified contacts: the best number of each
person, names missing from the alias table, owner types behind the residual
statuses, and the age of the replies that a job relies on.

Every report counts rows in partial aggregations before anything is compared,
so a firm, number or job that holds much of the data stays cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lineproof.functions.companies import exact_name_key
from lineproof.functions.phones import number_key
from lineproof.operators.summaries import COMPANY_MATCH, PERSON_MATCHES

MICROS_PER_HOUR = 3_600_000_000


def with_firm(rows: DataFrame, firms: DataFrame) -> DataFrame:
    """The rows whose cleaned ``co_id`` names a known firm, with its ``firm_id``."""
    known = firms.select("firm_id", F.col("firm_id").cast("string").alias("co_id")).distinct()
    return rows.join(known, "co_id")


def best_phone_per_contact(classified: DataFrame, firms: DataFrame) -> DataFrame:
    """For each person at a firm the verified number with the highest confidence, and how many they have.

    A person is a firm with a first and last name in lower case; rows without
    either name are left out. Ties go to the smaller number, then row.
    """
    verified = classified.where(F.col("line_status").isin(*PERSON_MATCHES, COMPANY_MATCH)
                                & F.col("first_name").isNotNull() & F.col("last_name").isNotNull())
    confidence = F.round(F.when(F.col("line_status") == COMPANY_MATCH, F.col("company_name_confidence"))
                         .otherwise(F.col("phone_confidence")).cast("double"), 6)
    person = ["firm_id", "first_name", "last_name"]
    rows = with_firm(verified, firms).select(
        "firm_id", F.lower("first_name").alias("first_name"), F.lower("last_name").alias("last_name"), "line",
        F.struct((-confidence).alias("order"), "line", "row_no", "line_status", confidence.alias("confidence")).alias("row"))
    per_line = rows.groupBy(*person, "line").agg(F.min("row").alias("row"))
    return (per_line.groupBy(*person).agg(F.min("row").alias("row"), F.count("line").alias("lines"))
            .select(*person, "row.line", "row.line_status", "row.row_no", "row.confidence", "lines"))


def suggest_company_aliases(residual: DataFrame, firms: DataFrame) -> DataFrame:
    """Business names that own a firm's contact numbers without being known for it.

    ``residual`` are the rows that no tier matched, so none of their owners has
    a known name of the firm. Spellings that differ only in case, spaces or
    punctuation are one name, shown as most rows write it.
    """
    rows = (with_firm(residual.where((F.col("n_owner_type") == "Business") & F.col("n_owner_name").isNotNull()), firms)
            .withColumn("name_key", exact_name_key(F.col("n_owner_name"))).where("name_key <> ''"))
    name = ["firm_id", "name_key"]
    counted = rows.groupBy(*name, F.col("n_owner_name").alias("owner_name"), "line").agg(F.count(F.lit(1)).alias("n"))
    evidence = (counted.groupBy(*name, "line").agg(F.sum("n").alias("n"))
                .groupBy(*name).agg(F.sum("n").alias("contacts"), F.count("line").alias("lines")))
    spelling = (counted.groupBy(*name, "owner_name").agg(F.sum("n").alias("n"))
                .groupBy(*name).agg(F.min(F.struct((-F.col("n")).alias("order"), "owner_name")).alias("usual")))
    return evidence.join(spelling, name).select(*name, "usual.owner_name", "contacts", "lines")


def owner_type_by_status(residual: DataFrame) -> DataFrame:
    """Contacts per residual status, owner type and prepaid flag; a missing value is a value of its own."""
    return (residual.groupBy(F.col("residual_status").cast("int").alias("line_status"),
                             F.col("n_owner_type").alias("owner_type"), "is_prepaid")
            .agg(F.count(F.lit(1)).alias("contacts")))


def reply_freshness_per_job(pending: DataFrame, chosen: DataFrame) -> DataFrame:
    """Per job: contacts with a usable reply, and the median and earliest time those replies were fetched.

    The median is exact, the earlier one of two middle values, and counts a
    reply once for each contact. Counts per hour show in which hour it lies;
    only the times of that hour are then put in order.
    """
    keys = (pending.select("source_id", number_key(F.col("line")).alias("phone_key"))
            .groupBy("source_id", "phone_key").agg(F.count(F.lit(1)).alias("n")))
    hour = F.floor(F.unix_micros("fetched_at") / MICROS_PER_HOUR).alias("hour")
    times = (keys.join(chosen.where("usable").select("phone_key", "fetched_at"), "phone_key")
             .groupBy("source_id", hour, "fetched_at").agg(F.sum("n").alias("n")))
    job = Window.partitionBy("source_id")
    hours = (times.groupBy("source_id", "hour").agg(F.sum("n").alias("in_hour"), F.min("fetched_at").alias("oldest"))
             .select("source_id", "hour", F.sum("in_hour").over(job).alias("contacts"),
                     F.min("oldest").over(job).alias("oldest_fetched_at"),
                     (F.sum("in_hour").over(job.orderBy("hour")) - F.col("in_hour")).alias("before"), "in_hour")
             .withColumn("middle", F.floor((F.col("contacts") + 1) / 2))
             .where("before < middle AND middle <= before + in_hour"))
    reached = F.col("before") + F.sum("n").over(job.orderBy("fetched_at"))
    return (times.join(hours, ["source_id", "hour"]).withColumn("reached", reached).where("reached >= middle")
            .groupBy("source_id", "contacts", "oldest_fetched_at").agg(F.min("fetched_at").alias("median_fetched_at"))
            .select("source_id", "contacts", "median_fetched_at", "oldest_fetched_at"))
