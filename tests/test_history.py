"""Past statuses of contacts, against runs over what was known at the time."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from lineproof import queries as Q
from lineproof.plans import verify as V


@pytest.mark.parametrize("name", ["small", "odd"])
def test_statuses_equal_runs_of_the_time(spark, request, name):
    folder = request.getfixturevalue(name)
    inp = Q._inputs(spark, folder)
    periods = defaultdict(list)
    for r in Q.verification_history(spark, folder).collect():
        periods[r.row_no].append((r.valid_from, r.valid_to, r.line_status))
    moments = inp.replies.select(F.expr("percentile_approx(fetched_at, array(0.4, 0.8))").alias("m")).first().m
    last = max(start for rows in periods.values() for start, _, _ in rows)
    for moment in (*moments, last + timedelta(days=3650)):
        run = V.build(inp.known_at(F.lit(moment)))
        want = {r.row_no: r.line_status for r in run.staged.select("row_no", "line_status").collect()}
        want |= {r.row_no: r.line_status for r in run.analysis.select("row_no", "line_status").collect()}
        held = {row: [s for start, end, s in rows if start <= moment and (end is None or moment < end)] for row, rows in periods.items()}
        assert {row: s for row, s in held.items() if s} == {row: [status] for row, status in want.items()}
    received = {r.row_no: r.received_at for r in inp.contacts.select("row_no", "received_at").collect()}
    assert {row: min(rows)[0] for row, rows in periods.items()} == received
    for rows in periods.values():
        rows.sort(key=lambda row: row[0])
        assert all(a[1] == b[0] and a[2] != b[2] for a, b in zip(rows, rows[1:])) and rows[-1][1] is None
