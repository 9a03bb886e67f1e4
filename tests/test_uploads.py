"""Parsing uploaded CSV lines, against Python's csv module."""

from __future__ import annotations

import csv

import pytest

from lineproof.sources import uploads as U

MAPPED = ("company_field", "id_field", "name_field", "phone_field")


def parse_files(lines, jobs):
    """Plain-Python reading of the upload rules, one job's file at a time."""
    by_job: dict[int, list] = {}
    for r in lines:
        by_job.setdefault(r.source_id, []).append((r.line_no, r.text))
    kept, mapped = {}, {}
    for job, rows in by_job.items():
        rows.sort()
        header_text = dict(rows).get(1)
        if header_text is None or job not in jobs:
            continue
        header = [h.strip() for h in next(csv.reader([header_text.lstrip("﻿")]))]
        wanted = [jobs[job][m] for m in MAPPED]
        if any(w is None or w not in header for w in wanted):
            continue
        for line_no, text in rows:
            if line_no == 1 or text == "":
                continue
            values = next(csv.reader([text]))
            if len(values) > len(header):
                continue
            values = [v if v != "" else None for v in values] + [None] * (len(header) - len(values))
            kept[(job, line_no)] = values
            mapped[(job, line_no)] = tuple(values[header.index(w)] for w in wanted)
    return kept, mapped


@pytest.fixture(scope="module", params=["medium", "odd"])
def parsed(request, spark):
    folder = request.getfixturevalue(request.param)
    lines = spark.read.parquet(f"{folder}/upload_lines.parquet")
    jobs = spark.read.parquet(f"{folder}/job_runs.parquet")
    job_map = {r.source_id: r.asDict() for r in jobs.collect()}
    return lines, jobs, parse_files(lines.collect(), job_map)


def test_kept_lines_and_fields(parsed):
    lines, jobs, (kept, _) = parsed
    got = {(r.source_id, r.line_no): list(r.fields) for r in U.read_contacts_lines(lines, jobs).collect()}
    assert got == kept


def test_mapped_columns(parsed):
    lines, jobs, (_, mapped) = parsed
    got = {(r.source_id, r.line_no): (r.co_id, r.original_id, r.full_name, r.line)
           for r in U.map_contact_columns(lines, jobs).collect()}
    assert got == mapped


def test_quarantine_reasons(spark):
    # Made-up files: job 1 has a good header, job 2 lacks the phone column.
    lines = spark.createDataFrame([
        (1, 1, "﻿Co, Id ,Name,Phone"), (1, 2, '7,a,"Smith, John",212-555-0101'), (1, 3, ""),
        (1, 4, "7,b,Ann,212,extra"), (1, 5, '8,c,"He said ""hi"""'),
        (2, 1, "Co,Id,Name"), (2, 2, "1,2,3"),
    ], "source_id long, line_no int, text string")
    jobs = spark.createDataFrame([(1, "Co", "Id", "Name", "Phone"), (2, "Co", "Id", "Name", "Phone")],
                                 "source_id long, company_field string, id_field string, name_field string, "
                                 "phone_field string")
    kept, quarantine = U.parse_lines(lines, jobs)
    assert {(r.source_id, r.line_no): list(r.fields) for r in kept.select("source_id", "line_no", "fields").collect()} == {
        (1, 2): ["7", "a", "Smith, John", "212-555-0101"],
        (1, 5): ["8", "c", 'He said "hi"', None]}
    assert {(r.source_id, r.line_no, r.reason) for r in quarantine.collect()} == {
        (1, 3, "empty_line"), (1, 4, "too_many_fields"), (2, 1, "header_missing_mapped_column")}


def test_large_job_ids_keep_their_line_numbers(spark):
    # Made-up files of two jobs, one with an id beyond 32 bits.
    lines = spark.createDataFrame([(job, n, text) for job in (7, 3_000_000_000) for n, text in ((1, "Co,Id,Name,Phone"), (2, "1,a,Ann,5"))],
                                  "source_id long, line_no int, text string")
    jobs = spark.createDataFrame([(job, "Co", "Id", "Name", "Phone") for job in (7, 3_000_000_000)],
                                 "source_id long, company_field string, id_field string, name_field string, phone_field string")
    rows = U.uploaded_contacts(lines, jobs).collect()
    assert sorted((r.source_id, r.row_no, r.line) for r in rows) == [(7, 2, "5"), (3_000_000_000, 2, "5")]
