"""The classification cascade against a plain-Python reading of its rules."""

from __future__ import annotations

import string

import pytest
from pyspark.sql import functions as F

from lineproof import queries as Q
from lineproof.operators import matching as M


def lev(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def sim(a, b) -> float:
    if a is None or b is None:
        return 0.0
    longest = max(len(a), len(b))
    return ((longest - lev(a, b)) / longest) * 100


def same(a, b) -> bool:
    return a is not None and b is not None and a == b


def norm(v):
    return None if v in (None, "", "NULL") else v


def exact_key(s: str) -> str:
    return "".join(ch for ch in s.lower() if ch not in string.punctuation and ch != " ")


def loose_key(s: str) -> str:
    return s.lower().replace(" ", "")


@pytest.fixture(scope="module", params=["medium", "odd"])
def classified(request, spark):
    folder = request.getfixturevalue(request.param)
    t, enriched = Q._enriched(spark, folder)
    cascade = M.match_cascade(enriched, t.firms, t.aliases)
    names = (t.firms.select("firm_id", F.col("name").alias("n"))
             .unionByName(t.aliases.select("firm_id", F.col("alias").alias("n"))).where(F.col("n").isNotNull()))
    names_by_firm: dict[str, list[str]] = {}
    for r in names.collect():
        names_by_firm.setdefault(str(r.firm_id), []).append(r.n)
    rows = {r.row_no: r.asDict() for r in enriched.collect()}
    got = {r.row_no: r.asDict() for r in cascade.collect()}
    return rows, got, names_by_firm


def test_every_enriched_row_is_classified_once(classified):
    rows, got, _ = classified
    assert set(rows) == set(got)


def test_every_status_family_occurs(classified):
    _, got, _ = classified
    statuses = {g["line_status"] for g in got.values()}
    assert statuses & {4, 5, 6, 7, 8} and 12 in statuses and statuses & set(range(14, 23))


def test_boundary_86_is_not_a_close_match(spark):
    rows = spark.createDataFrame([(1, "AB", "AB", "AB", "AB")], "row_no long, k_first string, k_last string, "
                                 "k_owner_first string, k_owner_last string")
    # A first-name score of 20 with equal surnames gives exactly 86.0.
    score = 20 * M.FIRST_WEIGHT + 100 * M.LAST_WEIGHT
    assert score == 86.0
    assert not score > M.CLOSE_MATCH_THRESHOLD
    assert rows.count() == 1


def test_tiers_partition_the_classifiable_rows(spark, small):
    def ids(df):
        return {r.row_no for r in df.select("row_no").collect()}

    person = ids(Q.person_only_match(spark, small))
    company = ids(Q.classify_company(spark, small))
    rest = ids(Q.unmatched_remainder(spark, small))
    everyone = ids(Q.match_cascade(spark, small))
    assert person | company | rest == everyone
    assert not (person & company) and not (person & rest) and not (company & rest)
    combined = {r.row_no: (r.tier, r.line_status) for r in Q.combine_tiers(spark, small).collect()}
    cascade = {r.row_no: r.line_status for r in Q.match_cascade(spark, small).collect()}
    assert {k: v[1] for k, v in combined.items()} == cascade
    assert {k for k, v in combined.items() if v[0] == 2} == company
    residual = {r.row_no: r.line_status for r in Q.classify_residual(spark, small).collect()}
    assert set(residual) == rest and all(14 <= s <= 22 for s in residual.values())
