"""Ownership classification of looked-up contacts.

Three tiers, first match wins:

* person (statuses 4-11): toll-free and missing-data cases, then phonetic
  name evidence between the contact and the number's owner or first
  associate;
* company (12): the owner's name is a known name of the contact's own firm;
* residual (14-22): weaker name evidence, the prepaid flag and owner type.

All three are column expressions over one row, so the cascade is a single
pass (``coalesce`` of the tiers) rather than three passes with anti-joins.
Phonetic keys are computed in place by one Arrow-batched UDF stage that
encodes each distinct name of a batch once and remembers keys across batches
in each Python worker. Joining a dictionary of distinct names back instead
would shuffle the wide rows once per name column as soon as the dictionary
is too large to broadcast; ``phonetic_dictionary`` still builds that table
for inspection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineproof.functions.labels import MOBILE_TYPES, TOLL_FREE, missing_as_null
from lineproof.functions.phonetic import phonetic_key_udf
from lineproof.operators.company import with_verdicts

# Name columns compared during matching, with the prefix of their key column.
NAME_COLUMNS = {
    "first_name": "k_first", "last_name": "k_last",
    "owner_firstname": "k_owner_first", "owner_lastname": "k_owner_last",
    "assoc1_firstname": "k_assoc_first", "assoc1_lastname": "k_assoc_last",
}

FIRST_WEIGHT, LAST_WEIGHT = 0.175, 0.825
CLOSE_MATCH_THRESHOLD = 86.0
COMPANY_CONFIDENCE = 98.0
COMPANY_MATCH = 12

SCORE_COLUMNS = ["owner_confidence", "sec_confidence", "phone_confidence", "company_name_confidence"]


def phonetic_dictionary(rows: DataFrame) -> DataFrame:
    """``(name, phonetic_key)`` for every distinct non-NULL compared name."""
    names = (rows.select(F.explode(F.array(*[F.col(c) for c in NAME_COLUMNS])).alias("name"))
             .where(F.col("name").isNotNull()).distinct())
    return names.withColumn("phonetic_key", phonetic_key_udf(F.col("name")))


def with_phonetic_keys(rows: DataFrame) -> DataFrame:
    """Add one key column per compared name (no join, no shuffle)."""
    return rows.withColumns({key_col: phonetic_key_udf(F.col(name_col)) for name_col, key_col in NAME_COLUMNS.items()})


def sim(a: Column, b: Column) -> Column:
    """Edit-distance similarity of two keys, 0-100; 0 when either is NULL."""
    longest = F.greatest(F.length(a), F.length(b))
    score = (longest - F.levenshtein(a, b)).cast("double") / longest * 100.0
    return F.when(a.isNull() | b.isNull(), F.lit(0.0)).otherwise(score)


def same(a: Column, b: Column) -> Column:
    """Equal phonetic keys, both present."""
    return F.coalesce(a.isNotNull() & b.isNotNull() & (a == b), F.lit(False))


def with_scores(rows: DataFrame) -> DataFrame:
    """Add the four similarities and the three confidences."""
    k = {c: F.col(c) for c in NAME_COLUMNS.values()}
    out = (rows
           .withColumn("owner_first_sim", sim(k["k_first"], k["k_owner_first"]))
           .withColumn("owner_last_sim", sim(k["k_last"], k["k_owner_last"]))
           .withColumn("assoc_first_sim", sim(k["k_first"], k["k_assoc_first"]))
           .withColumn("assoc_last_sim", sim(k["k_last"], k["k_assoc_last"])))
    owner = F.col("owner_first_sim") * FIRST_WEIGHT + F.col("owner_last_sim") * LAST_WEIGHT
    sec = F.col("assoc_first_sim") * FIRST_WEIGHT + F.col("assoc_last_sim") * LAST_WEIGHT
    return (out.withColumn("owner_confidence", owner)
            .withColumn("sec_confidence", sec)
            .withColumn("phone_confidence", F.greatest("owner_confidence", "sec_confidence")))


def with_swapped_scores(rows: DataFrame) -> DataFrame:
    """Add the four crossed similarities (contact first against owner last, and so on)."""
    k = {c: F.col(c) for c in NAME_COLUMNS.values()}
    return (rows
            .withColumn("owner_swap_first", sim(k["k_first"], k["k_owner_last"]))
            .withColumn("owner_swap_last", sim(k["k_last"], k["k_owner_first"]))
            .withColumn("assoc_swap_first", sim(k["k_first"], k["k_assoc_last"]))
            .withColumn("assoc_swap_last", sim(k["k_last"], k["k_assoc_first"])))


def with_normalized_fields(rows: DataFrame) -> DataFrame:
    """Missing-data spellings of owner name, owner type and line type become NULL."""
    return (rows.withColumn("n_owner_name", missing_as_null(F.col("owner_name")))
            .withColumn("n_owner_type", missing_as_null(F.col("owner_type")))
            .withColumn("n_line_type", missing_as_null(F.col("line_type"))))


def _k(name: str) -> Column:
    return F.col(NAME_COLUMNS[name])


def person_status() -> Column:
    """Person-tier status (4-11) or NULL."""
    first, last = _k("first_name"), _k("last_name")
    o_first, o_last = _k("owner_firstname"), _k("owner_lastname")
    a_first, a_last = _k("assoc1_firstname"), _k("assoc1_lastname")
    line_type, owner = F.col("n_line_type"), F.col("n_owner_name")
    full = (same(o_first, first) & same(o_last, last)) | (same(a_first, first) & same(a_last, last))
    return (F.when(F.coalesce(line_type == TOLL_FREE, F.lit(False)), F.lit(11))
            .when(owner.isNull() & line_type.isNull(), F.lit(9))
            .when(owner.isNull(), F.lit(10))
            .when(full, F.lit(4))
            .when(same(o_last, last) & same(a_last, last) & F.coalesce(line_type.isin(*MOBILE_TYPES), F.lit(False)),
                  F.lit(5))
            .when(same(o_last, last) & same(a_first, first), F.lit(6))
            .when(F.col("phone_confidence") > CLOSE_MATCH_THRESHOLD, F.lit(7))
            .when(same(o_last, last), F.lit(8)))


def residual_status() -> Column:
    """Residual-tier status (14-22); never NULL."""
    first, last = _k("first_name"), _k("last_name")
    o_first, o_last = _k("owner_firstname"), _k("owner_lastname")
    a_first, a_last = _k("assoc1_firstname"), _k("assoc1_lastname")
    owner_type, prepaid = F.col("n_owner_type"), F.col("is_prepaid")
    return (F.when(same(a_last, last), F.lit(14))
            .when(same(o_first, first), F.lit(15))
            .when(same(o_first, last) | same(o_last, first), F.lit(16))
            .when(same(a_first, last) | same(a_last, first), F.lit(17))
            .when(prepaid.isNull() & ~owner_type.eqNullSafe("Person"), F.lit(18))
            .when(F.coalesce(prepaid, F.lit(False)), F.lit(19))
            .when(owner_type.eqNullSafe("Business") & F.coalesce(F.length("line") > 1, F.lit(False)), F.lit(20))
            .when(owner_type.eqNullSafe("Person"), F.lit(21))
            .otherwise(F.lit(22)))


def company_match() -> Column:
    return F.col("exact_match") | F.col("contains_match")


def prepare(enriched: DataFrame, firms: DataFrame, aliases: DataFrame) -> DataFrame:
    """Keys, scores, normalised fields and company verdicts of every classifiable row."""
    return with_verdicts(with_scores(with_phonetic_keys(with_normalized_fields(enriched))), firms, aliases)


def with_tiers(prepared: DataFrame) -> DataFrame:
    """Add ``person_status``, ``company_status``, ``residual_status``, ``tier`` and ``line_status``."""
    person = person_status()
    company = F.when(person.isNull() & company_match(), F.lit(COMPANY_MATCH))
    out = (prepared.withColumn("person_status", person)
           .withColumn("company_status", company)
           .withColumn("residual_status", F.when(F.col("person_status").isNull() & F.col("company_status").isNull(),
                                                 residual_status())))
    tier = (F.when(F.col("person_status").isNotNull(), F.lit(1))
            .when(F.col("company_status").isNotNull(), F.lit(2)).otherwise(F.lit(3)))
    status = F.coalesce("person_status", "company_status", "residual_status").cast("int")
    return out.withColumn("tier", tier).withColumn("line_status", status)


def with_published_scores(tiered: DataFrame) -> DataFrame:
    """Tier 2 keeps only the company confidence; tiers 1 and 3 only the name confidences."""
    company = F.col("tier") == 2
    out = tiered
    for c in ("owner_confidence", "sec_confidence", "phone_confidence"):
        out = out.withColumn(c, F.when(~company, F.col(c)))
    return out.withColumn("company_name_confidence", F.when(company, F.lit(COMPANY_CONFIDENCE)))


def match_cascade(enriched: DataFrame, firms: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every classifiable row with its tier, status and published scores."""
    return with_published_scores(with_tiers(prepare(enriched, firms, aliases)))
