"""Reports on classified contacts and the reply store, against plain Python over the collected rows."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lineproof import queries as Q
from lineproof.functions.companies import exact_name_key
from lineproof.operators import findings, replies
from lineproof.tables import Tables


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _firms(spark, folder):
    return {str(r.firm_id): r.firm_id for r in Tables(spark, folder).firms.select("firm_id").collect()}


def test_best_phone_per_contact(spark, folder):
    firms, people = _firms(spark, folder), defaultdict(list)
    _, analysis = Q._analysis(spark, folder)
    for r in analysis.where("line_status BETWEEN 4 AND 8 OR line_status = 12").collect():
        if r.co_id in firms and r.first_name is not None and r.last_name is not None:
            confidence = r.company_name_confidence if r.line_status == 12 else r.phone_confidence
            people[firms[r.co_id], r.first_name.lower(), r.last_name.lower()].append(
                (-round(confidence, 6), r.line, r.row_no, r.line_status))
    got = {tuple(r[:3]): tuple(r[3:]) for r in Q.best_phone_per_contact(spark, folder).collect()}
    assert got.keys() == people.keys()
    for person, rows in people.items():
        order, line, row_no, status = min(rows)
        found = got[person]
        assert found[:3] + found[4:] == (line, status, row_no, len({r[1] for r in rows}))
        assert found[3] == pytest.approx(-order, abs=1e-6)


def test_suggested_aliases(spark, folder):
    firms, groups = _firms(spark, folder), defaultdict(list)
    rows = Q._prepared(spark, folder).where("tier = 3 AND n_owner_type = 'Business' AND n_owner_name IS NOT NULL")
    for r in rows.select("co_id", "line", "n_owner_name", exact_name_key(F.col("n_owner_name")).alias("key")).collect():
        if r.co_id in firms and r.key:
            groups[firms[r.co_id], r.key].append((r.n_owner_name, r.line))
    want = set()
    for (firm, key), found in groups.items():
        names = Counter(name for name, _ in found)
        usual = min(names, key=lambda name: (-names[name], name))
        want.add((firm, key, usual, len(found), len({line for _, line in found})))
    suggested = Q.suggest_company_aliases(spark, folder)
    assert {tuple(r) for r in suggested.collect()} == want
    known = Q.company_name_keys(spark, folder).select("firm_id", F.col("exact_key").alias("name_key"))
    assert suggested.join(known, ["firm_id", "name_key"]).isEmpty()


def test_owner_types_follow_the_residual_rules(spark, folder):
    rows = Q.owner_type_by_status(spark, folder).collect()
    assert sum(r.contacts for r in rows) == Q.classify_residual(spark, folder).count()
    rule = {18: lambda r: r.is_prepaid is None and r.owner_type != "Person", 19: lambda r: r.is_prepaid is True,
            20: lambda r: r.owner_type == "Business", 21: lambda r: r.owner_type == "Person",
            22: lambda r: r.is_prepaid is False and r.owner_type not in ("Business", "Person")}
    assert all(rule[r.line_status](r) for r in rows if r.line_status in rule)


def test_reply_freshness(spark, folder):
    t, pending, chosen = Q._pending_and_chosen(spark, folder)
    times = defaultdict(list)
    fetched = {r.phone_key: r.fetched_at for r in chosen.where("usable").collect()}
    for r in pending.select("source_id", findings.number_key(F.col("line")).alias("key")).collect():
        if r.key in fetched:
            times[r.source_id].append(fetched[r.key])
    want = {(job, len(x), sorted(x)[(len(x) - 1) // 2], min(x)) for job, x in times.items()}
    assert {tuple(r) for r in Q.reply_freshness_per_job(spark, folder).collect()} == want


def test_unreadable_bodies_are_listed_once(spark):
    rows = [(1, "2025550100", 200, "[]"), (1, "2025550100", 200, "[]"), (2, "2025550101", 200, None),
            (3, "2025550102", 200, '{"id": "a"}'), (4, "2025550103", 500, "down")]  # made up for this test
    table = spark.createDataFrame(rows, "reply_id bigint, phone string, http_status int, body string")
    found = replies.unreadable_replies(table.withColumn("fetched_at", F.lit(Q.LAST_REFRESH))).collect()
    assert sorted(r.reply_id for r in found) == [1, 2]
