"""Small value mappings: line classes, missing values, epoch rendering."""

from __future__ import annotations

from pyspark.sql import functions as F

from lineproof.functions.labels import line_class, millis_to_utc_text, missing_as_null


def test_utc_text_ignores_the_session_time_zone(spark):
    df = spark.createDataFrame([(1513085351000,), (0,), (1513085351999,)], "ms long")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = [r.t for r in df.select(millis_to_utc_text(F.col("ms")).alias("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == ["2017-12-12 13:29:11", "1970-01-01 00:00:00", "2017-12-12 13:29:11"]


def test_line_classes_and_missing_values(spark):
    df = spark.createDataFrame([("Landline",), ("FixedVOIP",), ("Mobile",), ("NonFixedVOIP",), ("TollFree",),
                                ("mobile",), ("Voicemail",), (None,), ("",), ("NULL",)], "t string")
    rows = df.select(line_class(F.col("t")).alias("c"), missing_as_null(F.col("t")).alias("m")).collect()
    assert [r.c for r in rows] == ["OFFICE LINE", "OFFICE LINE", "MOBILE LINE", "MOBILE LINE", "TOLLFREE",
                                   "CHECK DATA", "CHECK DATA", "CHECK DATA", "CHECK DATA", "CHECK DATA"]
    assert [r.m for r in rows][-3:] == [None, None, None]
    assert rows[5].m == "mobile"
