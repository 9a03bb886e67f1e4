"""Phone canonicalisation, screening status, join keys and regions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lineproof.functions import phones as P
from lineproof.operators import staging as S

# A tiny numbering plan: two US area codes, one Canadian, one Jamaican, and
# foreign calling codes of one to three digits.
PLAN = [("1212", "US"), ("1914", "US"), ("1416", "CA"), ("1876", "JM"),
        ("44", "GB"), ("7", "RU"), ("353", "IE"), ("35", "XX")]

CASES = [
    # typed, canonical line, status; the numbers are made up for the test
    ("(212) 555-0101", "212-555-0101", 0),
    ("212.555.0101", "212-555-0101", 0),
    ("1-212-555-0101", "212-555-0101", 0),
    ("+1 212 555 0101", "212-555-0101", 0),
    ("  +1 (416) 555-0199 ", "416-555-0199", 0),
    ("212-555-0101 ext 12", "212555010139812", 24),  # letters become keypad digits too
    ("212-555-0101 #12", "212555010112", 24),
    ("329-555-0101", "329-555-0101", 23),
    ("876-555-0101", "+1 876-555-0101", 24),
    ("+44 20 7946 0958", "+442079460958", 24),
    ("011 44 20 7946 0958", "+442079460958", 24),
    ("1-800-FLOWERS", "+1 800-356-9377", 24),
    ("CALL-NOW", None, 24),  # no digit at all: letters are not converted
    ("CALL-NOW-2", "22556692", 24),
    ("212-JKL-WXYZ", "+1 212-555-9999", 24),
    ("000-000-0000", "0000000000", 24),
    ("12345", "12345", 24),
    ("n/a", None, 24),
    ("", None, 24),
    (None, None, 24),
    ("２１２５５５０１０１", None, 24),  # full-width digits are not ASCII digits
]


@pytest.fixture(scope="module")
def classified(spark):
    rows = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "row_no long, line string")
    plan = spark.createDataFrame(PLAN, "prefix string, iso string")
    out = P.classify_phones(rows, plan, keep_raw="raw_line")
    return {r.row_no: r for r in out.collect()}, rows, plan


@pytest.mark.parametrize("i", range(len(CASES)))
def test_classify_phone_case(classified, i):
    got, _, _ = classified
    typed, line, status = CASES[i]
    assert (got[i].line, got[i].phone_status) == (line, status), typed
    assert got[i].raw_line == typed


def test_number_key_rules(spark):
    df = spark.createDataFrame([("212-555-0101",), ("12125550101",), ("+1 212-555-0101",), ("",), (None,),
                                ("1-",), ("22125550101",)], "v string")
    keys = [r.k for r in df.select(P.number_key(F.col("v")).alias("k")).collect()]
    assert keys == ["2125550101", "2125550101", "2125550101", None, None, "1", "22125550101"]


def test_region_uses_longest_foreign_prefix(classified):
    _, rows, plan = classified
    out = {r.row_no: r.region for r in P.assign_phone_region(rows, plan).collect()}
    typed = {c[0]: i for i, c in enumerate(CASES)}
    assert out[typed["(212) 555-0101"]] == "US"
    assert out[typed["876-555-0101"]] == "JM"
    assert out[typed["+44 20 7946 0958"]] == "GB"
    assert out[typed["1-800-FLOWERS"]] is None  # 800 is not in this plan
    assert out[typed["CALL-NOW"]] is None
    assert out[typed["n/a"]] is None


def test_region_prefers_three_digit_code(spark):
    plan = spark.createDataFrame(PLAN, "prefix string, iso string")
    rows = spark.createDataFrame([(1, "+353 1 555 0101"), (2, "+3599"), (3, "+7 495 555")], "row_no long, line string")
    out = {r.row_no: r.region for r in P.assign_phone_region(rows, plan).collect()}
    assert out == {1: "IE", 2: "XX", 3: "RU"}


def test_two_spellings_share_line(spark, small):
    plan = spark.read.parquet(f"{small}/dial_prefixes.parquet")
    rows = spark.createDataFrame([(1, "(212) 555-0101"), (2, "+1.212.555.0101")], "row_no long, line string")
    lines = {r.line for r in S.canonical_phones(rows, plan).collect()}
    assert len(lines) == 1


def test_digits_are_extracted_once_for_a_row(spark):
    typed = spark.range(1).select(F.lit("212-555-0101").alias("line"), (F.col("id") + 1).cast("string").alias("typed"))
    plan = spark.createDataFrame([("1212", "US")], "prefix string, iso string")
    text = P.classify_phones(typed.drop("line"), plan, "typed", "typed")._jdf.queryExecution().optimizedPlan().toString()
    assert text.count("regexp_replace(") == 2  # of the typed text, and of letters read as keypad digits
