"""Recurring verification: each run takes up the jobs that are not complete.

The steps of a job (staged rows, error ledger, results) are written and
recorded one after the other. A run leaves out what the record shows as done,
so the same call starts a first run, takes up new jobs, finishes a run that was
stopped at any point, and changes nothing when all is done.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineproof.operators import enrich as E
from lineproof.operators import matching as M
from lineproof.operators import replies as R
from lineproof.operators import results as RS
from lineproof.operators import staging as S
from lineproof.plans import verify as V
from lineproof.session import new_work_dir
from lineproof.sources.published import JobTables
from lineproof.sources.reply_store import ReplyStore

STEPS = ("staged", "errors", "results")


def verify_open_jobs(tables: JobTables, inp: V.Inputs, run: int, jobs: DataFrame | None = None,
                     on_step: Callable[[str], None] | None = None, lookups: ReplyStore | None = None) -> None:
    """Verify every job with contact rows that ``tables`` does not hold complete, or only those among ``jobs``.

    ``run`` is noted in the record. ``on_step`` is called with each step's
    name after it is recorded. With ``lookups``, a store kept from run to run,
    only the replies to the open jobs' numbers are fetched from it; without,
    one reply of every number in ``inp.replies`` is chosen for this run.
    """
    work = new_work_dir(tables.spark, "open-jobs")
    own = inp.contacts.select("source_id").distinct()
    own = V.store(own if jobs is None else own.join(jobs, "source_id", "left_semi"), f"{work}/jobs", None)
    chosen = None
    for step in STEPS:
        done = tables.record().where(F.col("step") == step)
        todo = V.store(own.join(done, "source_id", "left_anti"), f"{work}/{step}-jobs", None)
        if todo.isEmpty():
            continue
        if step == "staged":
            contacts = inp.contacts.join(todo, "source_id", "left_semi")
            rows = S.stage_contacts(contacts, inp.dial_plan, inp.jobs, inp.blocked)
        else:
            staged = tables.read("staged", S.STAGED_SCHEMA).join(todo, "source_id", "left_semi")
            pending, _ = S.split_by_status(staged)
            if lookups is not None:
                chosen = lookups.replies_to(E.with_lookup_key(pending).select("phone_key").distinct())
            elif chosen is None:
                chosen = V.store(R.latest_reply_per_phone(inp.replies), f"{work}/replies", None)
            if step == "errors":
                rows = E.error_ledger(pending, chosen, inp.jobs)
            else:
                enriched = V.store_compared(E.enrich(pending, chosen, inp.jobs), f"{work}/enriched")
                rows = RS.finalize_results(V.analysis_rows(M.match_cascade(enriched, inp.firms, inp.aliases)), inp.statuses)
        tables.commit(run, todo, {step: tables.write(step, rows)})
        if on_step:
            on_step(step)
