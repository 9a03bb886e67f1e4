"""Whose number is it: contacts, firms and owners brought together again after classification.

Screening and typing errors separate people from their numbers: a number that
repeats in a job drops all its contacts, a wrong company id hides the owner's
firm, a number is listed under a colleague, or it has passed to somebody else.
The reports here find such cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lineproof.functions.companies import clean_company_id, exact_name_key
from lineproof.functions.labels import missing_as_null
from lineproof.functions.phones import number_key
from lineproof.functions.phonetic import phonetic_key_udf
from lineproof.operators.company import company_name_keys
from lineproof.operators.findings import best_phone_per_contact, with_firm
from lineproof.operators.matching import same
from lineproof.operators.replies import parse_body, with_reply_key
from lineproof.operators.staging import canonical_phones, standardize_names
from lineproof.operators.summaries import COMPANY_MATCH, PERSON_MATCHES

MICROS_PER_DAY = 86_400_000_000


def best_of_repeated(tiered: DataFrame) -> DataFrame:
    """For each number that repeats in a job, the contact it belongs to and how many contacts share it.

    ``tiered`` are the repeated rows with a usable reply, classified as if they
    were pending. All rows of a number have the same reply. The smallest
    verified status wins, then the higher confidence, then the smaller row.
    """
    row = F.struct("line_status", (-F.col("phone_confidence")).alias("order"), "row_no", "original_id")
    verified = F.col("line_status").isin(*PERSON_MATCHES, COMPANY_MATCH)
    return (tiered.groupBy("source_id", "line").agg(F.min(F.when(verified, row)).alias("best"), F.count(F.lit(1)).alias("contacts"))
            .where(F.col("best").isNotNull())
            .select("source_id", "line", "best.row_no", "best.original_id", "best.line_status", "contacts"))


def correct_company_ids(residual: DataFrame, firms: DataFrame, aliases: DataFrame) -> DataFrame:
    """Rows that no tier matched whose number belongs to exactly one known firm, with that firm.

    ``known_id`` tells a wrong id from one that no firm has. Both joins have
    keys of their own, so a very common owner or typed id can be split.
    """
    ids = firms.select("firm_id").distinct()
    sole = (company_name_keys(firms, aliases).where("exact_key <> ''").join(ids, "firm_id", "left_semi")
            .groupBy("exact_key").agg(F.min("firm_id").alias("firm_id"), F.max("firm_id").alias("other")).where("firm_id = other")
            .select(F.concat(F.lit("name "), "exact_key").alias("_name"), "firm_id"))
    known = ids.select(F.concat(F.lit("firm "), F.col("firm_id").cast("string")).alias("_typed"), F.lit(True).alias("_known"))
    return (residual.where(F.col("n_owner_name").isNotNull())
            .select("row_no", "co_id", "owner_name", F.concat(F.lit("name "), exact_name_key(F.col("n_owner_name"))).alias("_name"))
            .join(sole, "_name")
            .withColumn("_typed", F.coalesce(F.concat(F.lit("firm "), F.col("co_id")), F.concat(F.lit("none "), F.col("row_no"))))
            .join(known, "_typed", "left")
            .select("row_no", "co_id", F.coalesce("_known", F.lit(False)).alias("known_id"), "firm_id", "owner_name"))


def firm_people(contacts: DataFrame, firms: DataFrame) -> DataFrame:
    """The distinct ``(firm_id, first_name, last_name)`` of contacts of known firms, in lower case; a name may be missing."""
    named = standardize_names(contacts.select(clean_company_id(F.col("co_id")).alias("co_id"), "full_name"))
    return with_firm(named, firms).select("firm_id", F.lower("first_name").alias("first_name"), F.lower("last_name").alias("last_name")).distinct()


def find_replacement_numbers(people: DataFrame, classified: DataFrame, firms: DataFrame) -> DataFrame:
    """Numbers in a firm's lists that sound like those of its people who have no verified number.

    ``people`` are the stored ``firm_people``: were they not stored, Spark would
    take conditions on names and their sounds down to every contact row.
    ``classified`` are the cascade's rows with their phonetic keys. Each
    number of a firm is offered under the names of its owner and first
    associate; toll-free lines and lines without an owner are left out.
    """
    person = ["firm_id", "first_name", "last_name"]
    people = (people.where("first_name IS NOT NULL AND last_name IS NOT NULL")
              .join(best_phone_per_contact(classified, firms).select(*person), person, "left_anti"))
    sound = F.concat_ws(" ", "firm_id", "k_first", "k_last").alias("_sound")
    known_sound = "k_first IS NOT NULL AND k_last IS NOT NULL"
    people = (people.withColumns({"k_first": phonetic_key_udf(F.col("first_name")), "k_last": phonetic_key_udf(F.col("last_name"))})
              .where(known_sound).select(*person, sound))
    holder = lambda via, who: F.struct(F.lit(via).alias("via"), F.col(f"k_{who}_first").alias("k_first"), F.col(f"k_{who}_last").alias("k_last"))
    lines = (with_firm(classified.where("line_status NOT BETWEEN 9 AND 11"), firms)
             .select("firm_id", "line", F.inline(F.array(holder("owner", "owner"), holder("associate", "assoc")))).where(known_sound)
             .groupBy("firm_id", "line", "k_first", "k_last").agg(F.max("via").alias("via"))  # "owner" comes last in the alphabet
             .select("line", "via", sound))
    return people.join(lines, "_sound").select(*person, "line", "via")


def reply_owners(replies: DataFrame) -> DataFrame:
    """The owner that each usable reply names, once per reply, with the phonetic keys of the first and last name."""
    owner = F.get(F.col("j.belongs_to"), 0)
    named = (parse_body(with_reply_key(replies).where(F.col("usable") & F.col("phone_key").isNotNull()))
             .select("phone_key", "fetched_at", "reply_id", missing_as_null(owner.getField("name")).alias("owner"),
                     owner.getField("firstname").alias("first"), owner.getField("lastname").alias("last"))
             .where(F.col("owner").isNotNull()).dropDuplicates(["phone_key", "fetched_at", "reply_id"]))
    return named.select("phone_key", "fetched_at", "reply_id", "owner", phonetic_key_udf(F.col("first")).alias("k_first"),
                        phonetic_key_udf(F.col("last")).alias("k_last"))


def owner_changes(owners: DataFrame) -> DataFrame:
    """Each reply whose owner is another one than in the reply before it for the same number.

    Names that differ only in case, spaces or punctuation, or whose first and
    last names sound alike, are one owner. Replies are put in order day by day,
    and a day's first one follows the last of the day before, so a number with
    very many replies is not sorted in one task.
    """
    day = F.floor(F.unix_micros("fetched_at") / MICROS_PER_DAY).alias("day")
    rows = owners.select("phone_key", day, F.struct("fetched_at", "reply_id", "owner", "k_first", "k_last").alias("now"))
    days = rows.groupBy("phone_key", "day").agg(F.max("now").alias("last"))
    days = days.select("phone_key", "day", F.lag("last").over(Window.partitionBy("phone_key").orderBy("day")).alias("earlier"))
    within = F.lag("now").over(Window.partitionBy("phone_key", "day").orderBy("now.fetched_at", "now.reply_id"))
    pairs = rows.withColumn("within", within).join(days, ["phone_key", "day"]).withColumn("old", F.coalesce("within", "earlier"))
    one_owner = ((exact_name_key(F.col("old.owner")) == exact_name_key(F.col("now.owner")))
                 | same(F.col("old.k_first"), F.col("now.k_first")) & same(F.col("old.k_last"), F.col("now.k_last")))
    return (pairs.where(F.col("old").isNotNull() & ~one_owner)
            .select("phone_key", "now.reply_id", "now.fetched_at", F.col("old.owner").alias("old_owner"), F.col("now.owner").alias("new_owner")))


def with_contacts_before(changes: DataFrame, contacts: DataFrame, dial_plan: DataFrame) -> DataFrame:
    """Add to each owner change how many contacts with that number had been uploaded before it was seen."""
    dialled = (canonical_phones(contacts.select("line", "received_at"), dial_plan)
               .select(number_key(F.col("line")).alias("phone_key"), "received_at").where(F.col("phone_key").isNotNull()))
    counts = (dialled.join(changes.select("phone_key", "reply_id", "fetched_at"), "phone_key").where("received_at < fetched_at")
              .groupBy("reply_id").agg(F.count(F.lit(1)).alias("contacts")))
    return (changes.join(counts, "reply_id", "left")
            .select("phone_key", "reply_id", "fetched_at", "old_owner", "new_owner", F.coalesce("contacts", F.lit(0)).alias("contacts")))
