"""Tables published job by job behind a commit record.

Every write goes to a folder of its own, and readers see only what the record
names: of each table and job the write that was committed last. So a write that
was stopped is never seen and is simply made again, a job's rows can be
replaced without touching those of other jobs, and tables committed together
change together. Earlier runs stay readable.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lineproof.session import path_exists

RECORD_SCHEMA = "source_id bigint, step string, run int, rows_stored bigint, written string, committed_at timestamp"


@dataclass(frozen=True)
class JobTables:
    """Published tables below ``folder``, one for each step of a run, all with a ``source_id``."""

    spark: SparkSession
    folder: str

    def record(self) -> DataFrame:
        """One row for each committed job and step: the run, how many rows it stored, and the write that holds them."""
        path = f"{self.folder}/record"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], RECORD_SCHEMA)
        return self.spark.read.schema(RECORD_SCHEMA).parquet(path)

    def write(self, step: str, rows: DataFrame) -> str:
        """Store ``rows``, still unseen, and return the name of the write.

        The rows of a job lie together, so a reader of some jobs skips most of
        the rest; thousands of small jobs share files instead of having one each.
        """
        written = f"w-{uuid.uuid4().hex}"
        rows.hint("rebalance", "source_id").sortWithinPartitions("source_id").write.parquet(f"{self.folder}/{step}/written={written}")
        return written

    def commit(self, run: int, jobs: DataFrame, writes: dict[str, str]) -> None:
        """Make the ``writes`` (name by step) current for ``jobs`` (source_id), all at once.

        A job without rows in a write then has none in that table. The entry
        is one file, which appears whole or not at all.
        """
        now = F.lit(datetime.now(timezone.utc))
        entries = []
        for step, written in writes.items():
            stored = (self.spark.read.schema("source_id bigint").parquet(f"{self.folder}/{step}/written={written}")
                      .groupBy("source_id").agg(F.count(F.lit(1)).alias("rows_stored")))
            entries.append(jobs.select("source_id").join(stored, "source_id", "left")
                           .select("source_id", F.lit(step).alias("step"), F.lit(run).cast("int").alias("run"),
                                   F.coalesce("rows_stored", F.lit(0)).cast("bigint").alias("rows_stored"),
                                   F.lit(written).alias("written"), now.alias("committed_at")))
        entry = entries[0]
        for other in entries[1:]:
            entry = entry.unionByName(other)
        entry.repartition(1).write.mode("append").parquet(f"{self.folder}/record")

    def read(self, step: str, schema: str, run: int | None = None) -> DataFrame:
        """The current rows of a table with the columns of ``schema``, or those that were current after ``run``."""
        record = self.record().where(F.col("step") == step)
        if run is not None:
            record = record.where(F.col("run") <= run)
        current = record.groupBy("source_id").agg(F.max_by("written", F.struct("run", "committed_at")).alias("written"))
        stored = self.spark.read.schema(f"{schema}, written string").parquet(f"{self.folder}/{step}")
        return stored.join(current, ["source_id", "written"], "left_semi").select(*StructType.fromDDL(schema).fieldNames())
