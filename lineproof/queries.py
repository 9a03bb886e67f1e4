"""Named jobs over a folder of input tables.

Each function takes a session and the folder that holds the Parquet tables
and returns a DataFrame. Jobs that publish tables write them below the
session's checkpoint folder (see ``lineproof.session.new_work_dir``) and
return the stored copy.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineproof.functions import phones as P
from lineproof.functions.companies import clean_company_id as clean_co
from lineproof.functions.labels import line_class, millis_to_utc_text, missing_as_null
from lineproof.operators import enrich as E
from lineproof.operators import findings as FD
from lineproof.operators import matching as M
from lineproof.operators import ownership as O
from lineproof.operators import replies as R
from lineproof.operators import results as RS
from lineproof.operators import staging as S
from lineproof.operators.company import company_aliases as _aliases
from lineproof.operators.company import company_name_keys as _name_keys
from lineproof.operators.company import with_verdicts
from lineproof.plans import recovery
from lineproof.plans import verify as V
from lineproof.plans.history import status_history
from lineproof.plans.jobs import verify_open_jobs
from lineproof.plans.people import link_people
from lineproof.plans.returned import line_outcomes, write_returned_files
from lineproof.session import new_work_dir
from lineproof.sources import stores as ST
from lineproof.sources import uploads as U
from lineproof.sources.published import JobTables
from lineproof.tables import Tables

# When the stored replies were last refreshed: later ones are merged in or retried.
LAST_REFRESH = datetime(2026, 7, 1, tzinfo=timezone.utc)


def _t(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


def _inputs(spark: SparkSession, folder: str, health_check: bool = False) -> V.Inputs:
    return V.Inputs.from_tables(_t(spark, folder), health_check)


def _staged(spark, folder, health_check=False) -> DataFrame:
    t = _t(spark, folder)
    return S.stage_contacts(t.contacts, t.dial_plan, t.jobs, None if health_check else t.blocked)


# --- standardisation and screening ---------------------------------------

def classify_phones(spark, folder):
    t = _t(spark, folder)
    return S.canonical_phones(t.contacts.select("row_no", "line"), t.dial_plan).select("row_no", "line", "phone_status")


def standardize_phones(spark, folder):
    t = _t(spark, folder)
    return S.canonical_phones(t.contacts.select("row_no", "line"), t.dial_plan).select("row_no", "raw_line", "line")


def assign_phone_region(spark, folder):
    t = _t(spark, folder)
    plan = S.bounded_broadcast(t.dial_plan.select("prefix", "iso"), S.DIAL_PLAN_MAX_ROWS)
    return P.assign_phone_region(t.contacts.select("row_no", "line"), plan).select("row_no", "region")


def standardize_names(spark, folder):
    t = _t(spark, folder)
    return S.standardize_names(t.contacts.select("row_no", "full_name")).select("row_no", "first_name", "last_name")


def phone_join_keys(spark, folder):
    t = _t(spark, folder)
    phoned = S.canonical_phones(t.contacts.select("row_no", "line"), t.dial_plan)
    return phoned.select("row_no", P.number_key(F.col("line")).alias("phone_key"))


def clean_company_id(spark, folder):
    t = _t(spark, folder)
    firm_ids = t.firms.select(F.col("firm_id").cast("string").alias("co_id"), F.lit(True).alias("_hit")).distinct()
    rows = t.contacts.select("row_no", clean_co(F.col("co_id")).alias("co_id"))
    return (rows.join(firm_ids, "co_id", "left")
            .select("row_no", "co_id", F.coalesce("_hit", F.lit(False)).alias("matches_firm")))


def flag_duplicate_lines(spark, folder):
    t = _t(spark, folder)
    return S.flag_rows(t.contacts, t.dial_plan, None, None).select("row_no", "duplicate")


def flag_blacklisted(spark, folder):
    t = _t(spark, folder)
    return S.flag_rows(t.contacts, t.dial_plan, None, t.blocked).select("row_no", "blacklisted")


def distinct_blacklist(spark, folder):
    return S.distinct_blacklist(_t(spark, folder).blocked)


def resolve_stage_status(spark, folder):
    return _staged(spark, folder).select("row_no", "line_status")


def stage_contacts(spark, folder):
    """Staged rows, stored partitioned by job; pending and screened sets stored apart."""
    out = new_work_dir(spark, "stage")
    staged = V.store(_staged(spark, folder), f"{out}/staged")
    pending, screened = S.split_by_status(staged)
    V.store(pending, f"{out}/pending")
    V.store(screened, f"{out}/screened")
    return staged


def split_by_status(spark, folder):
    out = new_work_dir(spark, "split")
    staged = V.store(_staged(spark, folder), f"{out}/staged")
    pending, screened = S.split_by_status(staged)
    V.store(pending, f"{out}/pending")
    V.store(screened, f"{out}/screened")
    return staged.select("row_no", "line_status", (F.col("line_status") == P.PENDING).alias("pending"))


# --- replies ---------------------------------------------------------------

def latest_reply_per_phone(spark, folder):
    """One chosen reply per key, stored as a one-per-key table."""
    chosen = R.latest_reply_per_phone(_t(spark, folder).replies)
    stored = V.store(chosen, f"{new_work_dir(spark, 'replies')}/reply_store", None)
    return stored.select("phone_key", "reply_id", "http_status", "fetched_at", "usable")


def _flat(spark, folder) -> DataFrame:
    chosen = R.latest_reply_per_phone(_t(spark, folder).replies)
    return R.parse_body(chosen.where(F.col("usable")))


def parse_line_attributes(spark, folder):
    """Line attributes of every usable reply; unreadable replies are stored in the error ledger."""
    V.store(R.unreadable_replies(_t(spark, folder).replies), f"{new_work_dir(spark, 'bodies')}/errors", None)
    return _flat(spark, folder).select("phone_key", *R.line_attribute_columns())


def flatten_owner(spark, folder):
    return _flat(spark, folder).select("phone_key", *R.owner_columns())


def flatten_current_address(spark, folder):
    return _flat(spark, folder).select("phone_key", *R.current_address_columns())


def join_address_history(spark, folder):
    return _flat(spark, folder).select("phone_key", R.address_history_column())


def flatten_associates(spark, folder):
    return _flat(spark, folder).select("phone_key", *R.associate_columns())


def join_alternate_phones(spark, folder):
    return _flat(spark, folder).select("phone_key", R.alternate_phones_column())


def first_warning_and_error(spark, folder):
    return _flat(spark, folder).select("phone_key", *R.warning_error_columns())


def normalize_missing(spark, folder):
    f = _flat(spark, folder)
    owner = F.get(F.col("j.belongs_to"), 0)
    return f.select("phone_key", missing_as_null(owner.getField("name")).alias("owner_name"),
                    missing_as_null(owner.getField("type")).alias("owner_type"),
                    missing_as_null(F.col("j.line_type")).alias("line_type"),
                    F.col("j.is_prepaid").alias("is_prepaid"))


def classify_line_type(spark, folder):
    f = _flat(spark, folder)
    return f.select("phone_key", F.col("j.line_type").alias("line_type"),
                    line_class(F.col("j.line_type")).alias("line_class"))


def _pending_and_chosen(spark, folder, health_check=False, body=True):
    t = _t(spark, folder)
    pending, _ = S.split_by_status(_staged(spark, folder, health_check))
    return t, pending, R.latest_reply_per_phone(t.replies, body=body)


def error_ledger(spark, folder):
    """Failed lookups, appended to a stored ledger."""
    t, pending, chosen = _pending_and_chosen(spark, folder, body=False)
    ledger = E.error_ledger(pending, chosen, t.jobs)
    return V.store(ledger, f"{new_work_dir(spark, 'ledger')}/errors")


def split_by_http_status(spark, folder):
    t, pending, chosen = _pending_and_chosen(spark, folder, body=False)
    rows = E.attach_replies(pending.select("row_no", "line"), chosen.select("phone_key", "reply_id", "http_status"))
    return (rows.where(F.col("reply_id").isNotNull())
            .select("row_no", "http_status", F.coalesce(F.col("http_status") == 200, F.lit(False)).alias("parsed")))


def enrich_from_responses(spark, folder):
    """Enriched rows stored as a table; failed lookups stored in the ledger.

    The staged rows and the chosen replies are stored first, so both outputs
    read them instead of staging and choosing twice.
    """
    t = _t(spark, folder)
    out = new_work_dir(spark, "enrich")
    staged = V.store(_staged(spark, folder), f"{out}/staged")
    pending, _ = S.split_by_status(staged)
    chosen = V.store(R.latest_reply_per_phone(t.replies), f"{out}/replies", None)
    V.store(E.error_ledger(pending, chosen, t.jobs), f"{out}/errors")
    return V.store(E.enrich(pending, chosen, t.jobs), f"{out}/enriched", None)


def _enriched(spark, folder, health_check=False) -> tuple[Tables, DataFrame]:
    t, pending, chosen = _pending_and_chosen(spark, folder, health_check)
    return t, E.enrich(pending, chosen, t.jobs)


def _stored_enriched(spark, folder, health_check=False) -> tuple[Tables, DataFrame]:
    """Enriched rows written once and read back.

    The cascade reads them twice (the rows, and their distinct company pairs),
    so storing them keeps staging, reply choice and JSON parsing from running
    twice in one plan.
    """
    t, enriched = _enriched(spark, folder, health_check)
    return t, V.store(enriched, f"{new_work_dir(spark, 'enriched')}/enriched", None)


# --- matching --------------------------------------------------------------

def _prepared(spark, folder):
    t, enriched = _stored_enriched(spark, folder)
    return M.with_tiers(M.prepare(enriched, t.firms, t.aliases))


def phonetic_dictionary(spark, folder):
    _, enriched = _enriched(spark, folder)
    return M.phonetic_dictionary(enriched)


def name_similarity(spark, folder):
    _, enriched = _enriched(spark, folder)
    rows = M.with_scores(M.with_phonetic_keys(enriched))
    return rows.select("row_no", "owner_first_sim", "owner_last_sim", "assoc_first_sim", "assoc_last_sim")


def swapped_name_similarity(spark, folder):
    _, enriched = _enriched(spark, folder)
    rows = M.with_swapped_scores(M.with_phonetic_keys(enriched))
    return rows.select("row_no", "owner_swap_first", "owner_swap_last", "assoc_swap_first", "assoc_swap_last")


def match_confidence(spark, folder):
    _, enriched = _enriched(spark, folder)
    rows = M.with_scores(M.with_phonetic_keys(enriched))
    return rows.select("row_no", "owner_confidence", "sec_confidence", "phone_confidence")


def classify_person(spark, folder):
    return _prepared(spark, folder).select("row_no", "person_status")


def _verdict_rows(spark, folder):
    t, enriched = _stored_enriched(spark, folder)
    return with_verdicts(M.with_normalized_fields(enriched), t.firms, t.aliases)


def match_company_exact(spark, folder):
    return _verdict_rows(spark, folder).select("row_no", "exact_match")


def match_company_contains(spark, folder):
    return _verdict_rows(spark, folder).select("row_no", "contains_match")


def classify_company(spark, folder):
    rows = _prepared(spark, folder).where(F.col("tier") == 2)
    return rows.select("row_no", F.col("company_status").alias("line_status"),
                       F.lit(M.COMPANY_CONFIDENCE).alias("company_name_confidence"))


def unmatched_remainder(spark, folder):
    return _prepared(spark, folder).where(F.col("tier") == 3).select("row_no", "source_id")


def classify_residual(spark, folder):
    rows = _prepared(spark, folder).where(F.col("tier") == 3)
    return rows.select("row_no", F.col("residual_status").alias("line_status"))


def classify_unencodable(spark, folder):
    rows = _prepared(spark, folder)
    unencodable = ((F.col("first_name").isNotNull() & F.col("k_first").isNull())
                   | (F.col("last_name").isNotNull() & F.col("k_last").isNull()))
    return rows.where(unencodable).select("row_no", "owner_confidence", "phone_confidence", "line_status")


def combine_tiers(spark, folder):
    return _prepared(spark, folder).select("row_no", "tier", "line_status")


def match_cascade(spark, folder):
    """Classified rows with scores and status, stored as the analysis table."""
    t, enriched = _stored_enriched(spark, folder)
    analysis = V.analysis_rows(M.match_cascade(enriched, t.firms, t.aliases))
    stored = V.store(analysis, f"{new_work_dir(spark, 'analysis')}/analysis", None)
    return stored.select("row_no", "source_id", *M.SCORE_COLUMNS, "line_status")


def person_only_match(spark, folder):
    rows = _prepared(spark, folder).where(F.col("tier") == 1)
    return rows.select("row_no", "source_id", "owner_confidence", "sec_confidence", "phone_confidence",
                       F.col("person_status").alias("line_status"))


def owner_company_keys(spark, folder):
    rows = _prepared(spark, folder).where(F.col("tier") == 3)
    return rows.select("row_no", F.concat(F.col("n_owner_name"), F.lit("@"), F.col("co_id")).alias("owner_key"))


def company_aliases(spark, folder):
    t = _t(spark, folder)
    return _aliases(t.firms, t.aliases)


def company_name_keys(spark, folder):
    t = _t(spark, folder)
    return _name_keys(t.firms, t.aliases)


# --- publishing ------------------------------------------------------------

def _analysis(spark, folder, health_check=False):
    t, enriched = _stored_enriched(spark, folder, health_check)
    return t, V.analysis_rows(M.match_cascade(enriched, t.firms, t.aliases))


def label_statuses(spark, folder):
    t, analysis = _analysis(spark, folder)
    return RS.label_statuses(analysis, t.statuses).select("row_no", "line_status", "display_name")


def finalize_results(spark, folder):
    """Published results, appended to a stored results table."""
    t, analysis = _analysis(spark, folder)
    return V.store(RS.finalize_results(analysis, t.statuses), f"{new_work_dir(spark, 'results')}/results")


def verify_contacts(spark, folder):
    """The whole standard job; every table stored, results returned."""
    return V.run_stored(spark, _inputs(spark, folder), new_work_dir(spark, "verify")).results


def health_check_contacts(spark, folder):
    """The whole job with the blocklist off for every job."""
    return V.run_stored(spark, _inputs(spark, folder, True), new_work_dir(spark, "health")).results


def retry_failed_lookups(spark, folder):
    """Rows that failed with replies up to 2026-07-01 UTC and classify with all replies."""
    return recovery.retry_failed_lookups(spark, _inputs(spark, folder), LAST_REFRESH, new_work_dir(spark, "retry"))


def epoch_millis_to_utc(spark, folder):
    """Arrival times of the contact rows as epoch milliseconds and as UTC text."""
    from lineproof.functions.labels import timestamp_to_millis
    rows = _t(spark, folder).contacts.select("row_no", timestamp_to_millis(F.col("received_at")).alias("ms"))
    return rows.withColumn("utc_text", millis_to_utc_text(F.col("ms")))


# --- job registry, uploaded files and stored tables -------------------------

def register_job(spark, folder):
    """Register every job name in opened_at order; a reused name keeps its first id.

    The registry is written twice from the same jobs: the second pass finds
    every name registered and appends nothing.
    """
    jobs = _t(spark, folder).jobs
    path = f"{new_work_dir(spark, 'registry')}/registry"
    registry = ST.register_jobs(spark, jobs, path, None)
    return ST.register_jobs(spark, jobs, path, registry).select("job_name", "source_id")


def read_contacts_csv(spark, folder):
    """Kept data lines of the uploaded files, fields in header order; rejects quarantined."""
    t = _t(spark, folder)
    kept, quarantine = U.parse_lines(t.upload_lines, t.jobs)
    V.store(quarantine, f"{new_work_dir(spark, 'quarantine')}/quarantine")
    return kept.select("source_id", "line_no", "fields")


def map_contact_columns(spark, folder):
    """The four mapped columns of every kept uploaded line."""
    t = _t(spark, folder)
    return U.map_contact_columns(t.upload_lines, t.jobs)


def verify_uploaded_files(spark, folder):
    """The whole verification over the uploaded files, keyed by (source_id, line_no)."""
    res = _verified_uploads(spark, folder)[1].results
    return res.select("source_id", F.col("row_no").cast("int").alias("line_no"),
                      *[c for c in res.columns if c not in ("row_no", "source_id")])


def _verified_uploads(spark, folder) -> tuple[Tables, V.Outputs]:
    t = _t(spark, folder)
    return t, V.run_stored(spark, V.Inputs.from_tables(t).with_contacts(U.uploaded_contacts(t.upload_lines, t.jobs)),
                           new_work_dir(spark, "uploads"))


def return_verified_files(spark, folder):
    """Every uploaded line in its place with its outcome, also written as one file per job for the uploader."""
    t, run = _verified_uploads(spark, folder)
    out = new_work_dir(spark, "returned")
    outcomes = V.store(line_outcomes(t.upload_lines, t.jobs, run, t.statuses), f"{out}/outcomes", None)
    write_returned_files(t.upload_lines, outcomes, f"{out}/files")
    return outcomes


def export_stage_csv(spark, folder):
    """Export the staged, screened, pending, analysis and result sets as headed CSV; read the staged one back."""
    out = new_work_dir(spark, "export")
    run = V.run_stored(spark, _inputs(spark, folder), f"{out}/stored")
    sets = {"staged": run.staged, "screened": run.screened, "pending": run.pending,
            "analysis": run.analysis.select("row_no", "source_id", *M.SCORE_COLUMNS, "line_status"), "results": run.results}
    for name, df in sets.items():
        ST.export_csv(df, f"{out}/csv/{name}")
    return ST.read_csv_export(spark, f"{out}/csv/staged", run.staged.columns)


def append_stage_table(spark, folder):
    """Write each job's staged rows into its partition of an empty stored table, then rewrite the last job.

    Rewriting a job replaces its partition, so the stored table ends with each
    staged row once.
    """
    out = new_work_dir(spark, "append")
    staged = V.store(_staged(spark, folder), f"{out}/staged", None)
    table = f"{out}/stage_table"
    ST.replace_job_partitions(staged, table)
    last = staged.agg(F.max("source_id").alias("source_id"))
    ST.replace_job_partitions(staged.join(F.broadcast(last), "source_id", "left_semi"), table)
    return V.read_stored(spark, table, staged)


def read_database_table(spark, folder):
    """The stored reply table, saved in the session catalog one reply_id range per file and read back."""
    from lineproof.sources import database as DB
    work = new_work_dir(spark, "catalog")
    name = f"phone_replies_{work.rsplit('-', 1)[-1]}"
    replies = spark.read.parquet(f"{folder.rstrip('/')}/phone_replies.parquet")
    DB.store_ranged_table(replies, name, f"{work}/{name}", "reply_id", spark.sparkContext.defaultParallelism)
    return DB.read_stored_table(spark, name).select("reply_id", "phone", "http_status", "body", "fetched_at")


def best_phone_per_contact(spark, folder):
    """Across all jobs, the verified number most likely to reach each person at a firm."""
    t, analysis = _analysis(spark, folder)
    return FD.best_phone_per_contact(analysis, t.firms)


def _residual(spark, folder):
    return _prepared(spark, folder).where(F.col("tier") == 3)


def suggest_company_aliases(spark, folder):
    """Business names that own a firm's contact numbers, as candidates for the alias table."""
    return FD.suggest_company_aliases(_residual(spark, folder), _t(spark, folder).firms)


def owner_type_by_status(spark, folder):
    """Residual contacts by status, owner type and prepaid flag, to check how the rules split them."""
    return FD.owner_type_by_status(_residual(spark, folder))


def reply_freshness_per_job(spark, folder):
    """How old the replies behind each job's contacts are, to decide when to look them up again."""
    _, pending, chosen = _pending_and_chosen(spark, folder)
    return FD.reply_freshness_per_job(pending, chosen)


def correct_company_ids(spark, folder):
    """Contacts filed under a wrong or missing company id, with the firm that owns their number."""
    t = _t(spark, folder)
    return O.correct_company_ids(_residual(spark, folder), t.firms, t.aliases)


def rescue_duplicate_contacts(spark, folder):
    """For each number that repeats in a job, the contact it belongs to."""
    t = _t(spark, folder)
    repeated = S.repeated_contacts(t.contacts, t.dial_plan, t.jobs, t.blocked)
    enriched = V.store(E.enrich(repeated, R.latest_reply_per_phone(t.replies), t.jobs), f"{new_work_dir(spark, 'rescue')}/enriched", None)
    return O.best_of_repeated(M.with_tiers(M.prepare(enriched, t.firms, t.aliases)))


def find_replacement_numbers(spark, folder):
    """Numbers that belong to people without a verified one but were typed for someone else at their firm."""
    t, enriched = _enriched(spark, folder)
    out = new_work_dir(spark, "replace")
    enriched = V.store_compared(enriched, f"{out}/enriched")
    columns = ["row_no", "co_id", "first_name", "last_name", "line", "line_status", "phone_confidence", "company_name_confidence",
               "k_owner_first", "k_owner_last", "k_assoc_first", "k_assoc_last"]
    classified = V.store(M.match_cascade(enriched, t.firms, t.aliases).select(*columns), f"{out}/classified", None)
    people = V.store(O.firm_people(t.contacts, t.firms), f"{out}/people", None)
    return O.find_replacement_numbers(people, classified, t.firms)


def reassigned_numbers(spark, folder):
    """Numbers that passed to another owner between lookups, and the contacts uploaded before that was seen."""
    t, out = _t(spark, folder), new_work_dir(spark, "reassigned")
    owners = V.store(O.reply_owners(t.replies), f"{out}/owners", None)
    changes = V.store(O.owner_changes(owners), f"{out}/changes", None)
    return O.with_contacts_before(changes, t.contacts, t.dial_plan)


def verification_history(spark, folder):
    """The status of every contact at any past moment, as periods, to audit the calls made then."""
    return status_history(_inputs(spark, folder), new_work_dir(spark, "history"))


def link_people_across_jobs(spark, folder):
    """Which contact rows of all jobs and firms are the same person; the master list is stored."""
    t = _t(spark, folder)
    return link_people(t.contacts, t.dial_plan, t.blocked, t.firms, new_work_dir(spark, "people"))
