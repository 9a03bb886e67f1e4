"""The end-to-end verification job.

``build`` returns the lazy outputs of a run (staged, pending, screened,
chosen replies, error ledger, enriched, analysis, results). ``run_stored``
executes it step by step, storing every table in a shared folder and reading
each back before the next step, so that a lost executor only costs the
current step. The staged table is partitioned by ``source_id``, so that a job's
rows can be read and replaced alone (dynamic partition overwrite). The others
are plain tables: with thousands of jobs, a file for each job and table would
take longer to write than the rows themselves.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineproof.operators import enrich as E
from lineproof.operators import matching as M
from lineproof.operators import replies as R
from lineproof.operators import results as RS
from lineproof.operators import staging as S
from lineproof.session import path_exists
from lineproof.tables import Tables


@dataclass(frozen=True)
class Inputs:
    """The input tables of a run. ``blocked=None`` runs every job as a health check."""

    contacts: DataFrame
    jobs: DataFrame
    dial_plan: DataFrame
    replies: DataFrame
    firms: DataFrame
    aliases: DataFrame
    statuses: DataFrame
    blocked: DataFrame | None

    @classmethod
    def from_tables(cls, t: Tables, health_check: bool = False) -> "Inputs":
        return cls(contacts=t.contacts, jobs=t.jobs, dial_plan=t.dial_plan, replies=t.replies,
                   firms=t.firms, aliases=t.aliases, statuses=t.statuses,
                   blocked=None if health_check else t.blocked)

    def with_contacts(self, contacts: DataFrame) -> "Inputs":
        return replace(self, contacts=contacts)

    def known_at(self, moment: Column) -> "Inputs":
        """The contacts received, replies fetched and blocklist entries added at or before ``moment``."""
        return replace(self, contacts=self.contacts.where(F.col("received_at") <= moment),
                       replies=self.replies.where(F.col("fetched_at") <= moment),
                       blocked=None if self.blocked is None else self.blocked.where(F.col("added_at") <= moment))


@dataclass
class Outputs:
    staged: DataFrame
    pending: DataFrame
    screened: DataFrame
    chosen: DataFrame
    errors: DataFrame
    enriched: DataFrame
    analysis: DataFrame
    results: DataFrame


# What classification and its results read of an enriched row.
COMPARED_COLUMNS = [*dict.fromkeys([c for c in RS.ANALYSIS_COLUMNS if c not in (*M.SCORE_COLUMNS, "tier", "line_status")]
                                   + list(M.NAME_COLUMNS))]


def store_compared(enriched: DataFrame, path: str) -> DataFrame:
    """Store what classification needs of enriched rows, for runs that do not keep the wide rows themselves.

    The cascade reads its rows twice (the rows, and their distinct company
    pairs). Addresses and other fields of the replies are neither parsed nor moved.
    """
    return store(enriched.select(*COMPARED_COLUMNS), path, None)


def analysis_rows(cascade: DataFrame) -> DataFrame:
    return cascade.select(*RS.ANALYSIS_COLUMNS)


def build(inp: Inputs, reply_cutoff: Column | None = None) -> Outputs:
    """Lazy outputs of a verification run over ``inp``."""
    staged = S.stage_contacts(inp.contacts, inp.dial_plan, inp.jobs, inp.blocked)
    pending, screened = S.split_by_status(staged)
    chosen = R.latest_reply_per_phone(inp.replies, reply_cutoff)
    errors = E.error_ledger(pending, chosen, inp.jobs)
    enriched = E.enrich(pending, chosen, inp.jobs)
    analysis = analysis_rows(M.match_cascade(enriched, inp.firms, inp.aliases))
    results = RS.finalize_results(analysis, inp.statuses)
    return Outputs(staged, pending, screened, chosen, errors, enriched, analysis, results)


def store(df: DataFrame, path: str, partition_by: str | None = "source_id", dynamic: bool = True) -> DataFrame:
    """Write ``df`` as Parquet and read it back.

    With ``dynamic`` only the partitions (jobs) present in ``df`` are replaced;
    otherwise, and where there is no table yet, the whole table is, which saves
    moving every partition on its own. Before a partitioned write the rows are
    rebalanced by the partition column, so each task writes into few partition
    folders, small jobs share a task and a large one is split over several.
    The table is read back with its declared schema: types of partition
    columns stay as they are, and an empty table is read as one.
    """
    spark = df.sparkSession
    if partition_by:
        df = df.hint("rebalance", partition_by)
    replaced_alone = partition_by and dynamic and path_exists(spark, path)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic" if replaced_alone else "static")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return read_stored(spark, path, df)


def read_stored(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """The stored table at ``path`` with the columns, types and column order of ``like``."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def run_stored(spark: SparkSession, inp: Inputs, out_dir: str,
               reply_cutoff: Column | None = None, by_job: bool = True) -> Outputs:
    """Execute a run, storing each table under ``out_dir`` and chaining from the stored copies.

    Without ``by_job`` the staged table is a plain one too, for runs whose jobs are never read or replaced alone.
    """
    staged = store(S.stage_contacts(inp.contacts, inp.dial_plan, inp.jobs, inp.blocked), f"{out_dir}/staged",
                   "source_id" if by_job else None)
    chosen = store(R.latest_reply_per_phone(inp.replies, reply_cutoff), f"{out_dir}/replies", None)
    return classify_stored(inp, staged, chosen, out_dir)


def classify_stored(inp: Inputs, staged: DataFrame, chosen: DataFrame, out_dir: str) -> Outputs:
    """The steps of a run after its ``staged`` rows and ``chosen`` replies, each stored under ``out_dir``."""
    pending, screened = S.split_by_status(staged)
    screened = store(screened, f"{out_dir}/screened", None)
    errors = store(E.error_ledger(pending, chosen, inp.jobs), f"{out_dir}/errors", None)
    enriched = store(E.enrich(pending, chosen, inp.jobs), f"{out_dir}/enriched", None)
    analysis = store(analysis_rows(M.match_cascade(enriched, inp.firms, inp.aliases)), f"{out_dir}/analysis", None)
    results = store(RS.finalize_results(analysis, inp.statuses), f"{out_dir}/results", None)
    return Outputs(staged, pending, screened, chosen, errors, enriched, analysis, results)
