"""Joining pending contacts to their chosen reply; the error ledger.

The reply side is reduced to one row per key and flattened before the join,
so every number is parsed once however many contacts share it, and the join
can never multiply contact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineproof.functions.companies import clean_company_id
from lineproof.functions.phones import number_key
from lineproof.operators.replies import flattened_reply_columns, parse_body

CONTACT_PART = ["login_id", "row_no", "source_id", "co_id", "original_id", "first_name", "last_name",
                "full_name", "line", "http_status"]

ERROR_SCHEMA = "row_no bigint, source_id bigint, login_id string, error string"


def with_lookup_key(staged: DataFrame) -> DataFrame:
    return staged.withColumn("phone_key", number_key(F.col("line")))


def attach_replies(rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """Left-join each row to its chosen reply by lookup key (at most one)."""
    return with_lookup_key(rows).join(chosen, "phone_key", "left")


def lookup_error(has_reply, http_status, usable):
    """Reason a pending row cannot be classified, or NULL when it can."""
    return (F.when(~has_reply, F.lit("no_reply"))
            .when(http_status.isNull(), F.lit("no_response"))
            .when(http_status != 200, F.concat(F.lit("http_"), http_status.cast("string")))
            .when(~usable, F.lit("bad_body")))


def looked_up(pending: DataFrame, chosen: DataFrame) -> DataFrame:
    """Pending rows with their chosen reply and an ``error`` column."""
    marked = chosen.withColumn("_has_reply", F.lit(True))
    joined = attach_replies(pending, marked)
    err = lookup_error(F.coalesce(F.col("_has_reply"), F.lit(False)), F.col("http_status"),
                       F.coalesce(F.col("usable"), F.lit(False)))
    return joined.withColumn("error", err).drop("_has_reply")


def with_login(rows: DataFrame, jobs: DataFrame) -> DataFrame:
    return rows.join(jobs.select("source_id", "login_id"), "source_id", "left")


def error_ledger(pending: DataFrame, chosen: DataFrame, jobs: DataFrame) -> DataFrame:
    """``(row_no, source_id, login_id, error)`` for every pending row whose lookup failed."""
    failed = looked_up(pending.select("row_no", "source_id", "line"),
                       chosen.select("phone_key", "http_status", "usable")).where(F.col("error").isNotNull())
    return with_login(failed, jobs).select("row_no", "source_id", "login_id", "error")


def enrich(pending: DataFrame, chosen: DataFrame, jobs: DataFrame) -> DataFrame:
    """The wide enriched row of every pending row with a usable reply."""
    flat = (parse_body(chosen.where(F.col("usable")))
            .select("phone_key", "http_status", *flattened_reply_columns()))
    rows = with_lookup_key(pending).join(flat, "phone_key", "inner")
    rows = with_login(rows, jobs).withColumn("co_id", clean_company_id(F.col("co_id")))
    reply_cols = [c for c in flat.columns if c not in ("phone_key", "http_status")]
    return rows.select(*CONTACT_PART, *reply_cols)
