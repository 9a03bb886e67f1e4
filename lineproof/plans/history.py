"""Which status every contact had at any past moment.

Rows, replies and blocklist entries are only ever added, so a status changes
at few moments: a contact comes in, replies for its number are fetched, its
number repeats in the job, its number is blocked. The last two end the lookup
for good. Each contact is classified once for each reply that it could see,
and nothing is run again for the moments between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lineproof.functions.companies import clean_company_id
from lineproof.functions.phones import PENDING, number_key
from lineproof.operators import matching as M
from lineproof.operators import replies as R
from lineproof.operators import staging as S
from lineproof.plans import verify as V


def line_limits(phoned: DataFrame, jobs: DataFrame, blocked: DataFrame | None) -> DataFrame:
    """``(source_id, line, repeated_at, listed_at)``: when a job's number came a second time, and when it was blocked."""
    lines = (phoned.where(F.col("line").isNotNull()).groupBy("source_id", "line")
             .agg(F.min(F.struct("received_at", "row_no")).alias("first"), F.count(F.lit(1)).alias("rows")))
    firsts = S.with_screen_key(lines.where("rows > 1")).select("_screen", F.col("first.row_no").alias("first_row"))
    again = (S.with_screen_key(phoned).join(firsts, "_screen").where("row_no <> first_row")
             .groupBy("source_id", "line").agg(F.min("received_at").alias("repeated_at")))
    limits = lines.select("source_id", "line").join(again, ["source_id", "line"], "left")
    if blocked is None:
        return limits.withColumn("listed_at", F.lit(None).cast("timestamp"))
    listed = (blocked.groupBy(number_key(F.col("number")).alias("phone_key")).agg(F.min("added_at").alias("listed_at"))
              .where(F.col("phone_key").isNotNull()))
    standard = F.coalesce(F.col("mode"), F.lit(S.STANDARD_MODE)) == S.STANDARD_MODE
    return (limits.withColumn("phone_key", number_key(F.col("line"))).join(listed, "phone_key", "left")
            .join(jobs.select("source_id", "mode"), "source_id", "left")
            .select("source_id", "line", "repeated_at", F.when(standard, F.col("listed_at")).alias("listed_at")))


def reply_versions(replies: DataFrame) -> DataFrame:
    """The usable replies of each number, flattened; of those fetched at the same moment the one with the largest id."""
    usable = R.with_reply_key(replies).where(F.col("usable") & F.col("phone_key").isNotNull())
    chosen = usable.groupBy("phone_key", "fetched_at").agg(F.max(F.struct("reply_id", "http_status", "body")).alias("best"))
    parsed = R.parse_body(chosen.select("phone_key", "fetched_at", F.lit(True).alias("usable"), "best.body"))
    return parsed.select("phone_key", "fetched_at", *R.flattened_reply_columns())


def status_history(inp: V.Inputs, out_dir: str) -> DataFrame:
    """``(row_no, valid_from, valid_to, line_status)``: each contact's longest periods of unchanged status.

    The first period starts when the contact came in and the last has no end.
    A contact whose lookup gave nothing usable so far has status 0.
    """
    contacts = inp.contacts.select("row_no", "source_id", "co_id", "full_name", "line", "received_at")
    phoned = V.store(S.standardize_names(S.canonical_phones(contacts, inp.dial_plan)), f"{out_dir}/contacts", None)
    limits = S.with_screen_key(line_limits(phoned, inp.jobs, inp.blocked).where("repeated_at IS NOT NULL OR listed_at IS NOT NULL"))
    since = lambda c: F.when(F.col(c).isNotNull(), F.greatest(c, "received_at"))
    timed = (S.with_screen_key(phoned).join(limits.select("_screen", "repeated_at", "listed_at"), "_screen", "left").drop("_screen")
             .withColumns({"repeated_at": since("repeated_at"), "listed_at": since("listed_at")})
             .withColumn("until", F.least("repeated_at", "listed_at")))
    timed = V.store(timed, f"{out_dir}/timed", None)

    seen = (timed.where((F.col("phone_status") == PENDING) & (F.col("until").isNull() | (F.col("until") > F.col("received_at"))))
            .withColumns({"phone_key": number_key(F.col("line")), "co_id": clean_company_id(F.col("co_id"))})
            .join(reply_versions(inp.replies), "phone_key").where("until IS NULL OR fetched_at < until"))
    matched = M.with_tiers(M.prepare(V.store(seen, f"{out_dir}/seen", None), inp.firms, inp.aliases))

    def changes(rows: DataFrame, at: str, step: int, status) -> DataFrame:
        fetched = F.col("fetched_at") if "fetched_at" in rows.columns else F.lit(None).cast("timestamp")
        return rows.select("row_no", F.col(at).alias("valid_from"),
                           F.struct(F.lit(step).alias("step"), fetched.alias("fetched_at"), status.cast("int").alias("line_status")).alias("change"))

    every = (changes(timed.where("until IS NULL OR until > received_at"), "received_at", 0, F.col("phone_status"))
             .unionByName(changes(matched.withColumn("at", F.greatest("received_at", "fetched_at")), "at", 1, F.col("line_status")))
             .unionByName(changes(timed.where("repeated_at < listed_at OR listed_at IS NULL AND repeated_at IS NOT NULL"),
                                  "repeated_at", 2, F.lit(S.DUPLICATE)))
             .unionByName(changes(timed.where("listed_at IS NOT NULL"), "listed_at", 3, F.lit(S.BLACKLISTED))))
    of_row = Window.partitionBy("row_no").orderBy("valid_from")
    return (every.groupBy("row_no", "valid_from").agg(F.max("change").alias("change"))
            .select("row_no", "valid_from", F.col("change.line_status").alias("line_status"))
            .withColumn("before", F.lag("line_status").over(of_row)).where("before IS NULL OR before <> line_status")
            .select("row_no", "valid_from", F.lead("valid_from").over(of_row).alias("valid_to"), "line_status"))
