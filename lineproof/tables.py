"""Access to the stored input tables of a verification workload.

A folder holds one Parquet table per name. ``Tables`` reads them lazily with
declared column selections so that the scans read only what a job uses.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

# Tables whose rows feed expression-heavy steps (phone and name parsing, JSON
# flattening) before any shuffle.
SPREAD_TABLES = ("contact_rows", "phone_replies", "upload_lines")


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the session's cores when its scan yields fewer splits.

    A large table already scans as many splits as there are cores, and is
    returned unchanged; a small one stored as a single row group would
    otherwise be parsed by one task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)

TABLE_NAMES = (
    "contact_rows", "job_runs", "upload_lines", "phone_replies", "blocked_numbers",
    "firms", "firm_aliases", "status_names", "dial_prefixes",
)


@dataclass
class Tables:
    """Lazy handles on the tables of one folder."""

    spark: SparkSession
    folder: str
    _cache: dict[str, DataFrame] = field(default_factory=dict)

    def get(self, name: str) -> DataFrame:
        if name not in self._cache:
            df = self.spark.read.parquet(f"{self.folder.rstrip('/')}/{name}.parquet")
            self._cache[name] = spread(df) if name in SPREAD_TABLES else df
        return self._cache[name]

    @property
    def contacts(self) -> DataFrame:
        return self.get("contact_rows")

    @property
    def jobs(self) -> DataFrame:
        return self.get("job_runs")

    @property
    def upload_lines(self) -> DataFrame:
        return self.get("upload_lines")

    @property
    def replies(self) -> DataFrame:
        return self.get("phone_replies")

    @property
    def blocked(self) -> DataFrame:
        return self.get("blocked_numbers")

    @property
    def firms(self) -> DataFrame:
        return self.get("firms")

    @property
    def aliases(self) -> DataFrame:
        return self.get("firm_aliases")

    @property
    def statuses(self) -> DataFrame:
        return self.get("status_names")

    @property
    def dial_plan(self) -> DataFrame:
        return self.get("dial_prefixes")
