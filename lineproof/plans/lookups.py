"""The whole verification with its lookup calls.

Calls cost money and time, so each is made once: the numbers to call are taken
in steps, and the replies of a step are stored before the next begins. A run
that was stopped and is started again under its name calls only the numbers
that it has no stored reply for; a later run calls those still without a usable one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineproof.functions.phones import number_key
from lineproof.operators import replies as R
from lineproof.operators import staging as S
from lineproof.operators.summaries import keys_to_fetch
from lineproof.plans import verify as V
from lineproof.session import new_work_dir, path_exists

CALLS_PER_STEP = 18_000  # half an hour at ten calls a second; at most these are made again after a stop
CALL_SCHEMA = "reply_id bigint, phone string, http_status int, body string, fetched_at timestamp, run string"

# Takes numbers to call (phone_key) and returns replies (phone, http_status, body, fetched_at).
Fetch = Callable[[DataFrame], DataFrame]


def stored_calls(spark: SparkSession, folder: str) -> DataFrame:
    """The replies of all calls made so far, with the name of their run."""
    if not path_exists(spark, folder):
        return spark.createDataFrame([], CALL_SCHEMA)
    return spark.read.schema(CALL_SCHEMA).parquet(folder)


def call_missing(spark: SparkSession, pending: DataFrame, stored: DataFrame, fetch: Fetch, calls: str, run: str,
                 calls_per_step: int = CALLS_PER_STEP) -> None:
    """Call every number of ``pending`` without a usable reply and store what comes back below ``calls``.

    Each step is a Spark job of its own: a provider that answers in bulk is
    better asked for many more numbers at a time than one with a call rate.
    """
    known = stored_calls(spark, calls)
    replies = stored.select("phone", "http_status", "body").unionByName(known.select("phone", "http_status", "body"))
    called = known.where(F.col("run") == run).select(number_key(F.col("phone")).alias("phone_key"))
    wanted = V.store(keys_to_fetch(pending, replies).select("phone_key").join(called, "phone_key", "left_anti"),
                     f"{new_work_dir(spark, 'calls')}/wanted", None)
    steps = -(-wanted.count() // calls_per_step)
    for step in range(steps):
        replies = fetch(wanted.where(F.pmod(F.xxhash64("phone_key"), F.lit(steps)) == step))
        (replies.select(F.monotonically_increasing_id().alias("reply_id"), "phone", F.col("http_status").cast("int"), "body", "fetched_at")
         .write.mode("append").parquet(f"{calls}/run={run}"))


def with_calls(stored: DataFrame, called: DataFrame) -> DataFrame:
    """One reply for each number from the chosen ``stored`` and ``called`` ones; called ones count as later."""
    usable = stored.where("usable").select("phone_key")
    called = called.where("usable").unionByName(called.where("NOT usable").join(usable, "phone_key", "left_anti").select(*called.columns))
    return stored.join(called.select("phone_key"), "phone_key", "left_anti").select(*stored.columns).unionByName(called)


def fetch_and_verify(spark: SparkSession, inp: V.Inputs, fetch: Fetch, folder: str, run: str,
                     calls_per_step: int = CALLS_PER_STEP) -> DataFrame:
    """Verify all contacts, calling the provider for pending numbers without a usable reply.

    Stores the tables of the run below ``folder/run`` and the replies below
    ``folder/calls``, which later runs share. Returns the results with
    ``fetched``: true when this run fetched the reply behind the row.
    """
    out, calls = f"{folder}/{run}", f"{folder}/calls"
    staged = V.store(S.stage_contacts(inp.contacts, inp.dial_plan, inp.jobs, inp.blocked), f"{out}/staged", dynamic=False)
    pending, _ = S.split_by_status(staged)
    call_missing(spark, pending, inp.replies, fetch, calls, run, calls_per_step)
    known = stored_calls(spark, calls)
    chosen = V.store(with_calls(R.latest_reply_per_phone(inp.replies), R.latest_reply_per_phone(known)), f"{out}/replies", None)
    results = V.classify_stored(inp, staged, chosen, out).results
    own = (R.latest_reply_per_phone(known.where(F.col("run") == run)).where("usable")
           .select("phone_key", "reply_id", "fetched_at"))
    fetched = chosen.join(own, ["phone_key", "reply_id", "fetched_at"], "left_semi").select("phone_key", F.lit(True).alias("fetched"))
    return (results.withColumn("phone_key", number_key(F.col("line"))).join(fetched, "phone_key", "left")
            .select(*results.columns, F.coalesce("fetched", F.lit(False)).alias("fetched")))
