"""Uploaded files handed back with their outcomes."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

from pyspark.sql import functions as F

from lineproof import queries as Q
from lineproof.plans import verify as V
from lineproof.plans.returned import line_outcomes, write_returned_files
from lineproof.sources.uploads import uploaded_contacts
from lineproof.tables import Tables


def test_every_line_comes_back_with_its_result(spark, odd):
    t = Tables(spark, odd)
    returned = Q.return_verified_files(spark, odd).collect()
    assert (Counter((r.source_id, r.line_no, r.text) for r in returned)
            == Counter(tuple(r) for r in t.upload_lines.where("line_no <> 1").select("source_id", "line_no", "text").collect()))
    columns = ["source_id", "line_no", "line", "line_status", "display_name"]
    results = Q.verify_uploaded_files(spark, odd).select(*columns).collect()
    assert (Counter(tuple(r[c] for c in columns) for r in returned if r.outcome == "classified" and r.display_name is not None)
            == Counter(map(tuple, results)))


def test_outcomes_and_files(spark, small, scratch):
    # Made-up files: job 3000000000 has a good header, job 2 lacks the phone column, job 3 is not registered.
    big = 3_000_000_000
    lines = spark.createDataFrame([
        (big, 1, "Co,Id,Name,Phone"), (big, 2, '7,a,"Smith, John",212-555-0101'), (big, 3, ""), (big, 4, "7,b,Ann,212,extra"),
        (big, 5, "8,c,Bo Roe,12"), (2, 1, "Co,Id,Name"), (2, 2, "1,2,3"), (2, 3, ""), (3, 2, "x")],
        "source_id long, line_no int, text string").repartition(4)
    t = Tables(spark, small)
    jobs = spark.createDataFrame([(job, "Co", "Id", "Name", "Phone", 0, "u") for job in (big, 2)],
                                 "source_id long, company_field string, id_field string, name_field string, "
                                 "phone_field string, mode int, login_id string")
    inputs = V.Inputs(uploaded_contacts(lines, jobs), jobs, t.dial_plan, t.replies.limit(0), t.firms, t.aliases, t.statuses, t.blocked)
    run = V.run_stored(spark, inputs, f"{scratch}/run")
    outcomes = line_outcomes(lines, jobs, run, t.statuses)
    got = {(r.source_id, r.line_no): (r.outcome, r.line_status) for r in outcomes.collect()}
    assert got == {(big, 2): ("failed", 0), (big, 3): ("blank", None), (big, 4): ("too_many_fields", None), (big, 5): ("screened", 24),
                   (2, 2): ("rejected_file", None), (2, 3): ("rejected_file", None), (3, 2): ("rejected_file", None)}
    named = outcomes.withColumn("display_name", F.when(F.col("line_no") == 5, 'no "US", number'))
    write_returned_files(lines, named, f"{scratch}/files")
    (file,) = Path(f"{scratch}/files/source_id={big}").glob("part-*")
    assert file.read_text().splitlines() == [
        "Co,Id,Name,Phone,outcome,line_status,display_name", '7,a,"Smith, John",212-555-0101,failed,0,', ",blank,,",
        "7,b,Ann,212,extra,too_many_fields,,", '8,c,Bo Roe,12,screened,24,"no ""US"", number"']
