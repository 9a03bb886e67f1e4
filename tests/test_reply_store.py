"""The bucketed reply store: choices, merges, and joins that leave the stored replies where they are."""

from __future__ import annotations

import pytest
from lineproof.operators.replies import latest_reply_per_phone


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def replies(spark, odd):
    return spark.read.parquet(f"{odd}/phone_replies.parquet")


@pytest.fixture
def no_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def _exchanges(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_choice_without_bodies_is_the_same(replies):
    whole = latest_reply_per_phone(replies)
    assert _rows(latest_reply_per_phone(replies, body=False)) == _rows(whole.drop("body"))
