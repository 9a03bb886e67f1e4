"""Uploaded contact files stored as lines: parsing, validation and column mapping.

Each job's lines (``source_id, line_no, text``) form one CSV file whose first
line is the header. Parsing is a column expression per line (fields are
comma-separated; a field wholly enclosed in double quotes may hold commas and
doubled quotes), so a file of any size is split across tasks like any table.
Each line is joined to its job's header, which is one row per job.

A job is rejected when its header lacks one of the four column names its
``job_runs`` row maps; data lines that are empty or have more fields than the
header are dropped; shorter lines are padded with NULL. Rejected jobs and
dropped lines are returned as a quarantine table with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAPPED_FIELDS = {"company_field": "co_id", "id_field": "original_id",
                 "name_field": "full_name", "phone_field": "line"}

# One CSV field, starting at the line start or after a comma: a wholly quoted
# field (doubled quotes inside, ending at a comma or the line end) or unquoted
# text. The separator is asserted, not consumed, so empty fields are kept. The
# repeats are possessive: a long field then needs no deep recursion.
_FIELD = r'(?<=^|,)("[^"]*+(?:""[^"]*+)*+"(?=,|$)|[^,]*+)'


def split_csv_line(text: Column) -> Column:
    """The raw fields of one CSV line, quotes still on (array of strings)."""
    return F.regexp_extract_all(text, F.lit(_FIELD), 1)


def unquote(field: Column) -> Column:
    """Remove the enclosing quotes of a quoted field and undouble inner quotes."""
    quoted = (F.length(field) >= 2) & field.startswith('"') & field.endswith('"')
    inner = F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def _values(text: Column) -> Column:
    """Field values of a line; an empty value, quoted or not, is NULL."""
    return F.transform(split_csv_line(text), lambda f: F.when(unquote(f) != "", unquote(f)))


def headers(lines: DataFrame) -> DataFrame:
    """``(source_id, header)``: each file's trimmed header names, byte-order mark removed."""
    first = lines.where(F.col("line_no") == 1)
    text = F.regexp_replace(F.col("text"), "^﻿", "")
    names = F.transform(split_csv_line(text), lambda f: F.trim(unquote(f)))
    return first.select("source_id", names.alias("header"))


def validated_headers(lines: DataFrame, jobs: DataFrame) -> DataFrame:
    """Headers with the position (1-based, 0 if absent) of each mapped column and ``valid``."""
    mapping = jobs.select("source_id", *MAPPED_FIELDS)
    h = headers(lines).join(mapping, "source_id", "inner")
    positions = [F.array_position("header", F.col(src)).alias(f"_pos_{dst}") for src, dst in MAPPED_FIELDS.items()]
    h = h.select("source_id", "header", *positions)
    valid = F.lit(True)
    for dst in MAPPED_FIELDS.values():
        valid = valid & (F.coalesce(F.col(f"_pos_{dst}"), F.lit(0)) > 0)
    return h.withColumn("valid", valid)


def parse_lines(lines: DataFrame, jobs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept rows ``source_id, line_no, fields``, quarantine ``source_id, line_no, reason``)."""
    h = validated_headers(lines, jobs)
    data = (lines.where(F.col("line_no") > 1)
            .join(h, "source_id", "inner")
            .withColumn("_raw", _values(F.col("text"))))
    width = F.size("header")
    n = F.size("_raw")
    reason = (F.when(~F.col("valid"), F.lit("header_missing_mapped_column"))
              .when(F.col("text") == "", F.lit("empty_line"))
              .when(n > width, F.lit("too_many_fields")))
    padded = F.concat(F.col("_raw"), F.array_repeat(F.lit(None).cast("string"), F.greatest(width - n, F.lit(0))))
    data = data.withColumn("reason", reason).withColumn("fields", padded)
    kept = data.where(F.col("reason").isNull()).select("source_id", "line_no", "fields", *[
        f"_pos_{dst}" for dst in MAPPED_FIELDS.values()])
    rejected_jobs = h.where(~F.col("valid")).select("source_id", F.lit(1).cast("int").alias("line_no"),
                                                   F.lit("header_missing_mapped_column").alias("reason"))
    dropped = data.where(F.col("reason").isNotNull() & F.col("valid")).select("source_id", "line_no", "reason")
    return kept, rejected_jobs.unionByName(dropped)


def read_contacts_lines(lines: DataFrame, jobs: DataFrame) -> DataFrame:
    """Kept data lines with their fields in header order (empty values NULL)."""
    kept, _ = parse_lines(lines, jobs)
    return kept.select("source_id", "line_no", "fields")


def map_contact_columns(lines: DataFrame, jobs: DataFrame) -> DataFrame:
    """``(source_id, line_no, co_id, original_id, full_name, line)`` from the mapped header names."""
    kept, _ = parse_lines(lines, jobs)
    cols = [F.get(F.col("fields"), F.col(f"_pos_{dst}") - 1).alias(dst) for dst in MAPPED_FIELDS.values()]
    return kept.select("source_id", "line_no", *cols)


def uploaded_contacts(lines: DataFrame, jobs: DataFrame) -> DataFrame:
    """Mapped uploaded rows in the contact-row layout; ``row_no`` is the line number, unique within its job only."""
    mapped = map_contact_columns(lines, jobs)
    return mapped.select(F.col("line_no").cast("long").alias("row_no"), "source_id",
                         "co_id", "original_id", "full_name", "line",
                         F.lit(None).cast("timestamp").alias("received_at"))
