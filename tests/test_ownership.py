"""Contacts, firms and owners brought together again, against plain Python over the collected rows."""

from __future__ import annotations

import json
import re
import string
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lineproof import queries as Q
from lineproof.functions.phones import number_key
from lineproof.operators import enrich as E
from lineproof.operators import matching as M
from lineproof.operators import ownership as O
from lineproof.operators import replies as R
from lineproof.tables import Tables

VERIFIED = {4, 5, 6, 7, 8, 12}


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def name_key(name: str) -> str:
    return re.sub(f"[{re.escape(string.punctuation)} ]", "", name.lower())


def test_repeated_numbers_go_to_their_owner(spark, folder):
    t = Tables(spark, folder)
    domestic = {r.row_no for r in Q.classify_phones(spark, folder).where("phone_status = 0").collect()}
    repeated = Q._staged(spark, folder).where("line_status = 3")
    contacts, groups = defaultdict(int), defaultdict(list)
    for r in repeated.collect():
        contacts[r.source_id, r.line] += r.row_no in domestic
    matched = M.with_tiers(M.prepare(E.enrich(repeated, R.latest_reply_per_phone(t.replies), t.jobs), t.firms, t.aliases))
    for r in matched.select("source_id", "line", "row_no", "original_id", "line_status", "phone_confidence").collect():
        if r.row_no in domestic and r.line_status in VERIFIED:
            groups[r.source_id, r.line].append((r.line_status, -r.phone_confidence, r.row_no, r.original_id))
    want = set()
    for number, rows in groups.items():
        status, _, row_no, original_id = min(rows, key=lambda row: row[:3])
        want.add((*number, row_no, original_id, status, contacts[number]))
    got = Q.rescue_duplicate_contacts(spark, folder).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_company_ids_follow_the_owner(spark, folder):
    t, firms = Tables(spark, folder), defaultdict(set)
    ids = {r.firm_id for r in t.firms.collect()}
    for r in Q.company_aliases(spark, folder).collect():
        if r.firm_id in ids and name_key(r.company_name):
            firms[name_key(r.company_name)].add(r.firm_id)
    want = set()
    for r in Q._residual(spark, folder).where("n_owner_name IS NOT NULL").select("row_no", "co_id", "owner_name").collect():
        found = firms.get(name_key(r.owner_name), ())
        if len(found) == 1:
            want.add((r.row_no, r.co_id, r.co_id in set(map(str, ids)), *found, r.owner_name))
    got = Q.correct_company_ids(spark, folder).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert all(str(r.firm_id) != r.co_id for r in got)


def test_owner_changes_within_and_across_days(spark):
    # Made-up replies: a changed spelling, a new owner on the same day, and the first one again weeks later.
    rows = [("2125550101", "2026-01-05 08:00:00", 1, "Ann Lee"), ("2125550101", "2026-01-05 09:00:00", 2, "ANN  LEE."),
            ("2125550101", "2026-01-05 10:00:00", 3, "Bo Roe"), ("2125550101", "2026-02-01 08:00:00", 4, "Ann Lee"),
            ("2125550102", "2026-02-01 08:00:00", 5, "Bo Roe")]
    owners = (spark.createDataFrame(rows, "phone_key string, fetched_at string, reply_id bigint, owner string")
              .withColumn("fetched_at", F.col("fetched_at").cast("timestamp"))
              .withColumns({"k_first": F.lit(None).cast("string"), "k_last": F.lit(None).cast("string")}))
    assert sorted((r.reply_id, r.old_owner, r.new_owner) for r in O.owner_changes(owners).collect()) == [
        (3, "ANN  LEE.", "Bo Roe"), (4, "Bo Roe", "Ann Lee")]


def test_names_are_compared_once_per_person_and_not_per_contact(spark):
    # Contacts and a firm made up for the test: one person listed twice, and one row without a name.
    contacts = spark.createDataFrame([("7", "Ann Lee"), ("7.0", "ANN LEE"), ("7", None), ("8", "Bo Lee")], "co_id string, full_name string")
    firms = spark.createDataFrame([(7, "Made-up Firm")], "firm_id long, name string")
    assert sorted(tuple(r) for r in O.firm_people(contacts, firms).where("first_name IS NOT NULL").collect()) == [(7, "ann", "lee")]
