"""Retrying failed lookups once more replies are stored.

A run verified with the replies known at a cutoff sends some pending rows to
the error ledger. When later replies arrive, only those rows are looked up
and classified again; the recovered rows are appended to the stored results
and removed from the stored ledger. (Late contact rows and restarts have
their own plans: ``incremental`` and ``resumable``.)
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineproof.functions.phones import number_key
from lineproof.operators import enrich as E
from lineproof.operators import matching as M
from lineproof.operators import replies as R
from lineproof.operators import results as RS
from lineproof.plans import verify as V
from lineproof.session import cut_lineage


def classify_rows(pending: DataFrame, inp: V.Inputs, work: str) -> DataFrame:
    """The results of pending staged rows, whose enriched rows are stored below ``work``."""
    numbers = E.with_lookup_key(pending).select("phone_key").distinct()
    replies = inp.replies.withColumn("phone_key", number_key(F.col("phone"))).join(numbers, "phone_key", "left_semi")
    enriched = V.store(E.enrich(pending, R.latest_reply_per_phone(replies), inp.jobs), f"{work}/enriched", None)
    return RS.finalize_results(V.analysis_rows(M.match_cascade(enriched, inp.firms, inp.aliases)), inp.statuses)


def retry_failed_lookups(spark: SparkSession, inp: V.Inputs, cutoff: datetime, out_dir: str) -> DataFrame:
    """Verify with replies up to ``cutoff``, then retry the failed rows with all replies.

    Recovered rows are merged into the stored results, so a repeated
    retry adds none twice, and removed from the stored ledger; the recovered
    result rows are returned.
    """
    first = V.run_stored(spark, inp, out_dir, F.lit(cutoff))
    failed = first.pending.join(first.errors.select("row_no"), "row_no", "left_semi")
    recovered = V.store(classify_rows(failed, inp, f"{out_dir}/retry"), f"{out_dir}/recovered", None)
    others = first.results.join(recovered.select("row_no"), "row_no", "left_anti").select(*recovered.columns)
    V.store(cut_lineage(others.unionByName(recovered)), f"{out_dir}/results", None)
    remaining = first.errors.join(recovered.select("row_no"), "row_no", "left_anti").select(*first.errors.columns)
    V.store(cut_lineage(remaining), f"{out_dir}/errors", None)
    return recovered
