"""Stored tables: per-job replacement, CSV exports and the job registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# CSV dialect of exports: RFC 4180 quoting (a quote inside a value is doubled),
# NULL as an empty field, the empty string as "", surrounding spaces kept.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""',
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


_EMPTY_MARK = "\u0000"


def replace_job_partitions(rows: DataFrame, path: str) -> None:
    """Write ``rows`` into a table partitioned by ``source_id``, replacing only their jobs.

    Rewriting a job with the same rows leaves the table unchanged, so a
    repeated or restarted write never doubles rows. The rows of a job are
    brought together first: each task then writes its jobs one at a time, and
    the jobs' partitions are replaced one at a time when all are written.
    """
    (rows.hint("rebalance", "source_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("source_id").parquet(path))


def job_ids(stored: DataFrame) -> list[int]:
    """Ids of the jobs in a stored table, ascending (one value per job)."""
    return [r.source_id for r in stored.select("source_id").distinct().orderBy("source_id").collect()]


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed CSV files (values with commas, quotes or line breaks quoted)."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv_export(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read an export back with every column as text."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    # The reader turns a quoted empty field into ``emptyValue`` and then any
    # value equal to ``nullValue`` (also empty) into NULL, so a quoted empty
    # field is read as a NUL character first and mapped back to "".
    raw = (spark.read.options(**CSV_OPTIONS).option("emptyValue", _EMPTY_MARK).option("multiLine", "true")
           .schema(schema).csv(path))
    return raw.select(*[F.when(F.col(c) == _EMPTY_MARK, F.lit("")).otherwise(F.col(c)).alias(c) for c in columns])


def registrations(jobs: DataFrame) -> DataFrame:
    """``(job_name, source_id)``: each distinct name with the id of its earliest job.

    Earliest means smallest ``opened_at``, ties to the smaller ``source_id``.
    """
    first = F.min_by("source_id", F.struct("opened_at", "source_id"))
    return jobs.groupBy("job_name").agg(first.alias("source_id"))


def register_jobs(spark: SparkSession, jobs: DataFrame, registry_path: str, registry: DataFrame | None) -> DataFrame:
    """Append the names not yet in ``registry`` to the stored registry; return it."""
    candidates = registrations(jobs)
    new = candidates if registry is None else candidates.join(registry.select("job_name"), "job_name", "left_anti")
    new.write.mode("append").parquet(registry_path)
    return spark.read.parquet(registry_path)
