"""Recurring, resumed and refreshed runs over published tables, and runs that call the provider."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from lineproof import queries as Q
from lineproof.functions.phones import number_key
from lineproof.operators import enrich as E
from lineproof.operators import matching as M
from lineproof.operators import results as RS
from lineproof.operators import staging as S
from lineproof.plans import lookups
from lineproof.plans import verify as V
from lineproof.plans.jobs import STEPS, verify_open_jobs
from lineproof.sources.published import JobTables
from lineproof.tables import Tables


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def inputs(spark, odd):
    return V.Inputs.from_tables(Tables(spark, odd))


@pytest.fixture(scope="module")
def full(inputs, tmp_path_factory):
    return V.run_stored(inputs.contacts.sparkSession, inputs, str(tmp_path_factory.mktemp("full")))


def test_stopped_and_recurring_runs_end_like_one_run(spark, inputs, full, scratch):
    class Stop(Exception):
        pass

    def stop_after_errors(step):
        if step == "errors":
            raise Stop

    tables = JobTables(spark, scratch)
    first = inputs.jobs.where(F.col("opened_at") < F.lit(Q.LAST_REFRESH))
    with pytest.raises(Stop):
        verify_open_jobs(tables, inputs, 1, first, on_step=stop_after_errors)
    assert {r.step for r in tables.record().select("step").distinct().collect()} == {"staged", "errors"}
    tables.write("results", full.results.limit(5))  # a write that was stopped before it was recorded
    verify_open_jobs(tables, inputs, 1, first)
    earlier = _rows(tables.record())
    verify_open_jobs(tables, inputs, 2)
    record = _rows(tables.record())
    assert set(earlier) <= set(record) and {r[2] for r in record} == {1, 2}
    verify_open_jobs(tables, inputs, 3)
    assert _rows(tables.record()) == record  # nothing was left to do
    jobs = inputs.contacts.select("source_id").distinct().count()
    assert len(record) == jobs * len(STEPS) == len({r[:2] for r in record})
    assert _rows(tables.read("staged", S.STAGED_SCHEMA)) == _rows(full.staged)
    assert _rows(tables.read("errors", E.ERROR_SCHEMA)) == _rows(full.errors)
    assert _rows(tables.read("results", RS.RESULT_SCHEMA)) == _rows(full.results)


def test_each_number_is_called_until_it_has_a_usable_reply(spark, inputs, full, scratch):
    body = '{"id": "Phone.made-up", "line_type": "Landline", "belongs_to": []}'  # made up for the test
    asked = []

    def provider(silent: int):
        """Answers all numbers but those whose last digit is below ``silent``; of these, even ones are refused."""
        def fetch(wanted):
            asked.extend(r.phone_key for r in wanted.collect())
            last = F.substring("phone_key", -1, 1).cast("int")
            return wanted.select(F.col("phone_key").alias("phone"),
                                 F.when(last >= silent, 200).when(last % 2 == 0, 429).alias("http_status"),
                                 F.when(last >= silent, body).alias("body"), F.lit(datetime(2026, 12, 1)).alias("fetched_at"))
        return fetch

    first = lookups.fetch_and_verify(spark, inputs, provider(4), scratch, "first")
    called, failed = set(asked), {k for k in asked if int(k[-1]) < 4}
    assert len(asked) == len(called) and failed and failed != called
    assert _rows(first.where("NOT fetched").drop("fetched")) == _rows(full.results)
    fetched = {r.key for r in first.where("fetched").select(number_key(F.col("line")).alias("key")).collect()}
    assert fetched == called - failed
    asked.clear()
    lookups.fetch_and_verify(spark, inputs, provider(0), scratch, "first")  # the same run again calls nothing twice
    assert not asked
    second = lookups.fetch_and_verify(spark, inputs, provider(0), scratch, "second")
    assert set(asked) == failed
    assert second.count() == full.pending.where(number_key(F.col("line")).isNotNull()).count()
    assert {r.key for r in second.where("fetched").select(number_key(F.col("line")).alias("key")).collect()} == failed


def test_company_join_shuffles_both_sides_for_itself(spark, inputs, full):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = M.match_cascade(full.enriched, inputs.firms, inputs.aliases)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange hashpartitioning(_pair") == 2


def test_small_jobs_share_files(spark, scratch):
    tables = JobTables(spark, scratch)
    rows = spark.range(600).select("id", (F.col("id") % 300).alias("source_id"))
    jobs = rows.select("source_id").distinct()
    tables.commit(1, jobs, {"staged": tables.write("staged", rows)})
    read = tables.read("staged", "id bigint, source_id bigint")
    assert read.count() == 600 and len(read.inputFiles()) < 30


@pytest.mark.parametrize("calls_per_step, steps", [(50, 1), (5, 4)])
def test_a_provider_in_bulk_is_asked_in_fewer_steps(spark, scratch, calls_per_step, steps):
    # Twenty made-up numbers and a made-up provider that knows them all.
    pending = spark.range(20).select(F.concat(F.lit("21255501"), F.lpad(F.col("id").cast("string"), 2, "0")).alias("line"))
    asked = []

    def fetch(wanted):
        asked.append(wanted)
        return wanted.select(F.col("phone_key").alias("phone"), F.lit(200).alias("http_status"), F.lit("{}").alias("body"),
                             F.current_timestamp().alias("fetched_at"))

    stored = spark.createDataFrame([], "phone string, http_status int, body string")
    lookups.call_missing(spark, pending, stored, fetch, f"{scratch}/calls", "first", calls_per_step)
    assert len(asked) == steps and lookups.stored_calls(spark, f"{scratch}/calls").select("phone").distinct().count() == 20
