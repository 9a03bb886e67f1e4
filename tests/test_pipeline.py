"""Laws of the whole verification job, stored tables and plans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lineproof import queries as Q
from lineproof.operators import staging as S
from lineproof.plans import verify as V
from lineproof.sources import stores as ST
from lineproof.tables import Tables


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module", params=["small", "odd"])
def run(request, spark):
    folder = request.getfixturevalue(request.param)
    return folder, V.build(V.Inputs.from_tables(Tables(spark, folder)))


def test_each_contact_ends_in_exactly_one_place(spark, run):
    folder, out = run
    contacts = spark.read.parquet(f"{folder}/contact_rows.parquet").select("row_no")
    screened = out.screened.select("row_no")
    failed = out.errors.select("row_no")
    published = out.analysis.select("row_no")
    ends = screened.unionAll(failed).unionAll(published)
    assert ends.count() == contacts.count()
    assert ends.distinct().count() == contacts.count()


def test_staging_laws(run):
    _, out = run
    staged = out.staged
    assert {r.line_status for r in staged.select("line_status").distinct().collect()} <= {0, 2, 3, 23, 24}
    repeated = (staged.where(F.col("line").isNotNull()).groupBy("source_id", "line")
                .agg(F.count(F.lit(1)).alias("n"), F.collect_set("line_status").alias("s"))
                .where(F.col("n") > 1))
    assert all(set(r.s) <= {2, 3} for r in repeated.collect())


def test_health_check_never_blacklists(spark, small):
    health = V.build(V.Inputs.from_tables(Tables(spark, small), health_check=True))
    assert health.staged.where(F.col("line_status") == 2).count() == 0
    standard = Q.verify_contacts(spark, small).select("row_no")
    checked = Q.health_check_contacts(spark, small).select("row_no")
    assert standard.subtract(checked).count() == 0


def test_csv_export_round_trip(spark, odd, scratch):
    staged = S.stage_contacts(*[spark.read.parquet(f"{odd}/{n}.parquet")
                                for n in ("contact_rows", "dial_prefixes", "job_runs", "blocked_numbers")])
    ST.export_csv(staged, f"{scratch}/staged")
    back = ST.read_csv_export(spark, f"{scratch}/staged", staged.columns)
    as_text = staged.select(*[F.col(c).cast("string").alias(c) for c in staged.columns])
    assert _rows(back) == _rows(as_text)


def test_made_up_csv_values_survive(spark, scratch):
    # Made-up values with commas, quotes, line breaks, spaces and an empty string.
    values = [(1, 'a,b'), (2, 'say "hi"'), (3, "two\nlines"), (4, " padded "), (5, ""), (6, None)]
    df = spark.createDataFrame(values, "id long, v string")
    ST.export_csv(df, f"{scratch}/odd")
    back = {r.id: r.v for r in ST.read_csv_export(spark, f"{scratch}/odd", ["id", "v"]).collect()}
    assert back == {str(k): v for k, v in values}


def test_rewriting_a_job_replaces_it(spark, small, scratch):
    staged = V.store(S.stage_contacts(*[spark.read.parquet(f"{small}/{n}.parquet")
                                        for n in ("contact_rows", "dial_prefixes", "job_runs",
                                                  "blocked_numbers")]), f"{scratch}/staged")
    jobs = ST.job_ids(staged)
    for job in jobs + jobs[:1]:
        ST.replace_job_partitions(staged.where(F.col("source_id") == job), f"{scratch}/table")
    table = spark.read.parquet(f"{scratch}/table").select(*staged.columns)
    assert _rows(table) == _rows(staged)


def test_registry_keeps_first_id(spark, scratch):
    jobs = spark.createDataFrame([(1, "a.csv", "2026-01-02"), (2, "a.csv", "2026-01-01"), (3, "b.csv", "2026-01-03")],
                                 "source_id long, job_name string, opened_at string")
    first = ST.register_jobs(spark, jobs, f"{scratch}/reg", None)
    again = ST.register_jobs(spark, jobs.union(spark.createDataFrame([(4, "c.csv", "2026-02-01")], jobs.schema)),
                             f"{scratch}/reg", first)
    assert sorted(tuple(r) for r in again.select("job_name", "source_id").collect()) == [
        ("a.csv", 2), ("b.csv", 3), ("c.csv", 4)]


def test_plan_has_no_cartesian_join_or_row_python(spark, small):
    plan = V.build(V.Inputs.from_tables(Tables(spark, small))).results._jdf.queryExecution().executedPlan().toString()
    for forbidden in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert forbidden not in plan


def test_health_check_equals_standard_run_for_health_check_jobs(spark, odd):
    modes = {r.source_id: r.mode for r in spark.read.parquet(f"{odd}/job_runs.parquet").collect()}
    standard = {r.row_no: r.source_id for r in Q.verify_contacts(spark, odd).select("row_no", "source_id").collect()}
    checked = {r.row_no: r.source_id for r in Q.health_check_contacts(spark, odd).select("row_no", "source_id").collect()}
    for job, mode in modes.items():
        mine = {k for k, v in standard.items() if v == job}
        theirs = {k for k, v in checked.items() if v == job}
        if mode == 1:
            assert mine == theirs
        else:
            assert mine <= theirs


def test_only_the_staged_table_has_a_folder_for_each_job(spark, small, scratch):
    run = V.run_stored(spark, V.Inputs.from_tables(Tables(spark, small)), scratch)
    assert all("/source_id=" in file for file in run.staged.inputFiles())
    assert not any("/source_id=" in file for table in (run.screened, run.errors, run.results) for file in table.inputFiles())


def test_appending_all_jobs_takes_two_writes(spark, small, monkeypatch):
    writes, replace = [], ST.replace_job_partitions
    monkeypatch.setattr(ST, "replace_job_partitions", lambda rows, path: writes.append(rows) or replace(rows, path))
    table = Q.append_stage_table(spark, small)
    assert _rows(table) == _rows(Q.stage_contacts(spark, small))
    every, last = (rows.select("source_id").distinct().count() for rows in writes)
    assert every == table.select("source_id").distinct().count() and last == 1
