"""Stored tables keep their types, also when they are empty."""

from __future__ import annotations

from pyspark.sql import functions as F

from lineproof.operators.replies import plain_decimal
from lineproof.plans import verify as V
from lineproof.sources.uploads import split_csv_line
from lineproof.tables import Tables


def test_partition_column_keeps_its_type(spark, scratch):
    rows = spark.createDataFrame([(1, 7), (2, 8)], "row_no bigint, source_id bigint")
    assert V.store(rows, f"{scratch}/t").dtypes == rows.dtypes


def test_empty_partitioned_table_is_read_back(spark, scratch):
    rows = spark.createDataFrame([], "row_no bigint, source_id bigint")
    back = V.store(rows, f"{scratch}/t")
    assert back.dtypes == rows.dtypes and back.count() == 0


def test_run_without_failed_lookups_or_screened_rows(spark, small, scratch):
    inputs = V.Inputs.from_tables(Tables(spark, small), health_check=True)
    full = V.build(inputs)
    usable = full.pending.join(full.errors.select("row_no"), "row_no", "left_anti").select("row_no").limit(20)
    chosen = V.store(usable, f"{scratch}/chosen", None)
    out = V.run_stored(spark, inputs.with_contacts(inputs.contacts.join(chosen, "row_no", "left_semi")), f"{scratch}/run")
    assert out.errors.count() == 0 and out.screened.count() == 0
    assert out.results.count() == 20
    assert dict(out.results.dtypes)["source_id"] == "bigint"


def test_long_quoted_csv_fields(spark):
    # Made-up lines: one very long field, one with very many doubled quotes.
    fields = ['"' + "a," * 50_000 + '"', '"' + '""' * 10_000 + '"']
    rows = spark.createDataFrame([(f"1,{f},x",) for f in fields], "text string")
    found = [r.f for r in rows.select(split_csv_line(F.col("text")).alias("f")).collect()]
    assert found == [["1", f, "x"] for f in fields]


def test_plain_decimals(spark):
    numbers = spark.createDataFrame([(0.0005,), (-12.5,), (40.0,), (12345678.25,)], "x double")
    assert [r.t for r in numbers.select(plain_decimal(F.col("x")).alias("t")).collect()] == [
        "0.0005", "-12.5", "40.0", "12345678.25"]
