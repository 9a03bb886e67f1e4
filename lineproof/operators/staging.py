"""Staging: standardise every contact row and assign its screening status.

Statuses: 0 pending lookup, 2 blocklisted (standard-mode jobs only),
3 duplicate within the job, 23 unknown region, 24 foreign or malformed.
Blocklisting beats duplication, which beats the phone status.

Screening is computed on the distinct ``(source_id, line)`` keys rather than
per row: the keys are counted with a partial (map-side) aggregation, so a
placeholder number repeated millions of times collapses to one row per task
before the shuffle; the blocklist and job mode are joined to those keys; and
only the flagged keys are joined back to the rows, which is usually a small
table that adaptive execution broadcasts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineproof.functions import names as N
from lineproof.functions import phones as P
from lineproof.session import bounded_broadcast

BLACKLISTED, DUPLICATE = 2, 3
STANDARD_MODE, HEALTH_CHECK_MODE = 0, 1

STAGED_COLUMNS = ["row_no", "source_id", "co_id", "original_id", "first_name", "last_name",
                  "full_name", "line", "line_status"]

STAGED_SCHEMA = ("row_no bigint, source_id bigint, co_id string, original_id string, first_name string, "
                 "last_name string, full_name string, line string, line_status int")

# Numbering plans have at most a few thousand prefixes.
DIAL_PLAN_MAX_ROWS = 100_000


def standardize_names(contacts: DataFrame) -> DataFrame:
    """Add ``first_name`` and ``last_name`` split from ``full_name``."""
    first, last = N.first_last_of_text(N.clean_name(F.col("full_name")))
    return contacts.withColumns({"first_name": first, "last_name": last})


def distinct_blacklist(blocked: DataFrame) -> DataFrame:
    """One row per distinct non-empty key of the blocklist's numbers."""
    return (blocked.select(P.number_key(F.col("number")).alias("number_key"))
            .where(F.col("number_key").isNotNull()).distinct())


def canonical_phones(contacts: DataFrame, dial_plan: DataFrame) -> DataFrame:
    """Canonical ``line`` and ``phone_status`` for each row (typed value in ``raw_line``)."""
    plan = bounded_broadcast(dial_plan.select("prefix", "iso"), DIAL_PLAN_MAX_ROWS)
    return P.classify_phones(contacts, plan, keep_raw="raw_line")


def line_counts(phoned: DataFrame) -> DataFrame:
    """Rows per non-NULL canonical line and job (pre-aggregated before the shuffle)."""
    return (phoned.where(F.col("line").isNotNull())
            .groupBy("source_id", "line").agg(F.count(F.lit(1)).alias("rows")))


def screened_keys(phoned: DataFrame, jobs: DataFrame | None, blocked: DataFrame | None,
                  counts: DataFrame | None = None) -> DataFrame:
    """``(source_id, line, screen_status, blacklisted, duplicate)`` for every line key of a job.

    ``jobs=None`` or ``blocked=None`` means the blocklist never applies.
    ``counts`` (``source_id, line, rows``) replaces the counts of ``phoned``
    when the rows of a key are not all at hand (incremental runs).
    """
    keys = (line_counts(phoned) if counts is None else counts).withColumn("phone_key", P.number_key(F.col("line")))
    if blocked is not None:
        listed = distinct_blacklist(blocked).withColumn("_listed", F.lit(True))
        keys = keys.join(listed, keys.phone_key == listed.number_key, "left").drop("number_key")
    else:
        keys = keys.withColumn("_listed", F.lit(None).cast("boolean"))
    if jobs is not None and blocked is not None:
        modes = jobs.select("source_id", F.col("mode").alias("_mode"))
        keys = keys.join(modes, "source_id", "left")
        applies = F.coalesce(F.col("_mode"), F.lit(STANDARD_MODE)) == STANDARD_MODE
    else:
        applies = F.lit(False)
    blacklisted = F.coalesce(F.col("_listed"), F.lit(False))
    duplicate = F.col("rows") > 1
    status = F.when(applies & blacklisted, F.lit(BLACKLISTED)).when(duplicate, F.lit(DUPLICATE))
    return keys.select("source_id", "line", status.alias("screen_status"),
                       blacklisted.alias("blacklisted"), duplicate.alias("duplicate"))


def with_screen_key(rows: DataFrame) -> DataFrame:
    """Add ``_screen``, the key that joins rows to their job's screened lines.

    It is a column of its own so that both sides of the join are shuffled for
    it and a line that is very common in a job can be split over tasks. Rows
    without a line get keys that match nothing and spread evenly.
    """
    named = F.concat_ws("|", "source_id", "line")
    if "row_no" in rows.columns:
        named = F.when(F.col("line").isNull(), F.concat(F.lit("no line "), F.col("row_no"))).otherwise(named)
    return rows.withColumn("_screen", named)


def stage_contacts(contacts: DataFrame, dial_plan: DataFrame, jobs: DataFrame | None = None,
                   blocked: DataFrame | None = None, counts: DataFrame | None = None) -> DataFrame:
    """Standardised and screened contact rows (``STAGED_COLUMNS``).

    Each job is screened in its own ``job_runs.mode``; pass ``blocked=None``
    for a health check, where the blocklist never applies. ``counts`` gives
    the rows per ``(source_id, line)`` over all rows of the job when
    ``contacts`` holds only some of them.
    """
    phoned = canonical_phones(contacts.select("row_no", "source_id", "co_id", "original_id",
                                              "full_name", "line"), dial_plan)
    return stage_phoned(phoned, jobs, blocked, counts)


def stage_phoned(phoned: DataFrame, jobs: DataFrame | None, blocked: DataFrame | None,
                 counts: DataFrame | None = None) -> DataFrame:
    """Stage rows whose phones are already canonical (``line``, ``phone_status``)."""
    flagged = screened_keys(phoned, jobs, blocked, counts).where(F.col("screen_status").isNotNull())
    staged = (with_screen_key(standardize_names(phoned))
              .join(with_screen_key(flagged).select("_screen", "screen_status"), "_screen", "left")
              .withColumn("line_status", F.coalesce(F.col("screen_status"), F.col("phone_status")).cast("int")))
    return staged.select(*STAGED_COLUMNS)


def repeated_contacts(contacts: DataFrame, dial_plan: DataFrame, jobs: DataFrame | None, blocked: DataFrame | None) -> DataFrame:
    """Staged rows that screening drops only because their number, a domestic one, repeats in the job."""
    phoned = canonical_phones(contacts.select("row_no", "source_id", "co_id", "original_id", "full_name", "line"), dial_plan)
    staged = stage_phoned(phoned.where(F.col("phone_status") == P.PENDING), jobs, blocked, line_counts(phoned))
    return staged.where(F.col("line_status") == DUPLICATE)


def flag_rows(contacts: DataFrame, dial_plan: DataFrame, jobs: DataFrame | None,
              blocked: DataFrame | None) -> DataFrame:
    """Per row: canonical line, phone status and the duplicate and blocklist flags."""
    phoned = canonical_phones(contacts.select("row_no", "source_id", "line"), dial_plan)
    keys = screened_keys(phoned, jobs, blocked)
    return (with_screen_key(phoned).join(with_screen_key(keys).drop("source_id", "line"), "_screen", "left").drop("_screen")
            .withColumn("duplicate", F.coalesce("duplicate", F.lit(False)))
            .withColumn("blacklisted", F.coalesce("blacklisted", F.lit(False))))


def split_by_status(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(pending rows with status 0, screened rows with any other status)."""
    pending = staged.where(F.col("line_status") == P.PENDING)
    screened = staged.where(F.col("line_status") != P.PENDING)
    return pending, screened
