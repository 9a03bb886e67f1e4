"""Phone-number standardisation as column expressions.

A typed phone is judged once, from its raw text:

* no ASCII digit: no canonical line, status 24;
* a leading ``+`` not followed by ``1``, or digits starting with ``011``:
  foreign, written ``+`` and the digits after the prefix, status 24;
* any ASCII letter: letters become keypad digits, status 24; the line is
  ``+1 AAA-BBB-CCCC`` when the digits are domestic-shaped, else the digits;
* domestic-shaped digits (``1?[2-9]\\d{9}``): the region of ``1`` plus the area
  code decides: US or CA gives ``AAA-BBB-CCCC`` and status 0, no region gives
  ``AAA-BBB-CCCC`` and 23, another region ``+1 AAA-BBB-CCCC`` and 24;
* anything else keeps its digits, status 24.

The region comes from a numbering-plan table joined by prefix, so the plan
stays data rather than code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOMESTIC_SHAPE = r"^1?[2-9][0-9]{9}$"

# Telephone keypad letters, A-Z then a-z: ABC 2, DEF 3, GHI 4, JKL 5, MNO 6,
# PQRS 7, TUV 8, WXYZ 9.
KEYPAD_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
KEYPAD_DIGITS = "22233344455566677778889999" * 2

PENDING, UNKNOWN_REGION, FOREIGN_OR_MALFORMED = 0, 23, 24
DOMESTIC_REGIONS = ("US", "CA")


def ascii_digits(c: Column) -> Column:
    return F.regexp_replace(c, "[^0-9]", "")


def number_key(c: Column) -> Column:
    """Join key of any phone text: ASCII digits, less a leading 1 of eleven.

    Empty keys are NULL so that they never match.
    """
    return F.nullif(F.regexp_replace(ascii_digits(c), "^1([0-9]{10})$", "$1"), F.lit(""))


def _nanp(ten: Column) -> Column:
    return F.concat_ws("-", F.substring(ten, 1, 3), F.substring(ten, 4, 3), F.substring(ten, 7, 4))


def with_phone_shape(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the intermediate columns that classify a typed phone.

    ``_kind`` is one of none, foreign, lettered, domestic, other; ``_dial_key``
    is ``1`` plus the area code for domestic-shaped numbers (lettered ones
    included) and ``_foreign_digits`` the digits after a foreign prefix.
    """
    # Columns of their own, so that each pattern is matched once for a row
    # however many of the columns below need it.
    raw, digits, plus_foreign, lettered = F.col(line_col), F.col("_all_digits"), F.col("_plus_foreign"), F.col("_lettered")
    df = df.withColumns({"_all_digits": ascii_digits(raw), "_plus_foreign": raw.rlike(r"^\s*\+(?!1)"),
                         "_lettered": raw.rlike("[A-Za-z]")})
    df = df.withColumn("_work", F.when(lettered, ascii_digits(F.translate(raw, KEYPAD_LETTERS, KEYPAD_DIGITS))).otherwise(digits))
    work, shaped = F.col("_work"), F.col("_shaped")
    df = df.withColumn("_shaped", work.rlike(DOMESTIC_SHAPE))
    foreign = plus_foreign | digits.startswith("011")
    ten = F.when(F.length(work) == 11, F.substring(work, 2, 10)).otherwise(work)
    kind = (F.when(raw.isNull() | (digits == ""), F.lit("none"))
            .when(foreign, F.lit("foreign"))
            .when(lettered, F.lit("lettered"))
            .when(shaped, F.lit("domestic"))
            .otherwise(F.lit("other")))
    return (df
            .withColumn("_kind", kind)
            .withColumn("_digits", F.when(F.col("_kind") == "lettered", work).otherwise(digits))
            .withColumn("_nanp", F.when(shaped, _nanp(ten)))
            .withColumn("_dial_key", F.when(F.col("_kind").isin("lettered", "domestic") & shaped,
                                            F.concat(F.lit("1"), F.substring(ten, 1, 3))))
            .withColumn("_foreign_digits", F.when(F.col("_kind") == "foreign",
                                                  F.when(plus_foreign, digits).otherwise(F.substring(digits, 4, 1 << 30))))
            .drop("_all_digits", "_plus_foreign", "_lettered", "_work", "_shaped"))


def with_domestic_region(df: DataFrame, dial_plan: DataFrame) -> DataFrame:
    """Left-join the region of ``_dial_key``; the plan is a small code table."""
    plan = dial_plan.select(F.col("prefix").alias("_dial_key"), F.col("iso").alias("_dial_iso"))
    return df.join(plan, "_dial_key", "left")


def canonical_line_col() -> Column:
    kind, iso = F.col("_kind"), F.col("_dial_iso")
    return (F.when(kind == "none", F.lit(None).cast("string"))
            .when(kind == "foreign", F.concat(F.lit("+"), F.col("_foreign_digits")))
            .when(kind == "lettered", F.when(F.col("_nanp").isNotNull(), F.concat(F.lit("+1 "), F.col("_nanp")))
                  .otherwise(F.col("_digits")))
            .when(kind == "domestic", F.when(iso.isNull() | iso.isin(*DOMESTIC_REGIONS), F.col("_nanp"))
                  .otherwise(F.concat(F.lit("+1 "), F.col("_nanp"))))
            .otherwise(F.col("_digits")))


def phone_status_col() -> Column:
    kind, iso = F.col("_kind"), F.col("_dial_iso")
    return (F.when((kind == "domestic") & iso.isin(*DOMESTIC_REGIONS), F.lit(PENDING))
            .when((kind == "domestic") & iso.isNull(), F.lit(UNKNOWN_REGION))
            .otherwise(F.lit(FOREIGN_OR_MALFORMED)))


SHAPE_COLUMNS = ["_kind", "_digits", "_nanp", "_dial_key", "_foreign_digits", "_dial_iso"]


def classify_phones(df: DataFrame, dial_plan: DataFrame, line_col: str = "line",
                    out_line: str = "line", keep_raw: str | None = None) -> DataFrame:
    """Replace ``line_col`` by the canonical line and add ``phone_status``.

    With ``keep_raw`` the typed value is kept under that name.
    """
    shaped = with_domestic_region(with_phone_shape(df, line_col), dial_plan)
    if keep_raw:
        shaped = shaped.withColumn(keep_raw, F.col(line_col))
    out = (shaped.withColumn(out_line, canonical_line_col())
           .withColumn("phone_status", phone_status_col()))
    return out.drop(*[c for c in SHAPE_COLUMNS if c != out_line])


def assign_phone_region(df: DataFrame, dial_plan: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``region``: the plan's region of the number's dialling prefix.

    Domestic-shaped and lettered numbers use ``1`` plus the area code; foreign
    numbers use the longest prefix of the plan that does not start with ``1``.
    Each length of prefix in the plan is an equi-join against the code table.
    """
    shaped = with_domestic_region(with_phone_shape(df, line_col), dial_plan)
    foreign_plan = dial_plan.where(~F.col("prefix").startswith("1"))
    lengths = sorted((r.n for r in foreign_plan.select(F.length("prefix").alias("n")).distinct().collect()), reverse=True)
    for n in lengths:
        plan_n = foreign_plan.where(F.length("prefix") == n).select(
            F.col("prefix").alias(f"_p{n}"), F.col("iso").alias(f"_iso{n}"))
        shaped = (shaped.withColumn(f"_p{n}", F.when(F.length("_foreign_digits") >= n,
                                                     F.substring("_foreign_digits", 1, n)))
                  .join(plan_n, f"_p{n}", "left"))
    foreign = F.coalesce(*[F.col(f"_iso{n}") for n in lengths], F.lit(None).cast("string"))
    region = F.when(F.col("_kind") == "foreign", foreign).otherwise(F.col("_dial_iso"))
    return (shaped.withColumn("region", region)
            .drop(*SHAPE_COLUMNS, *[f"{c}{n}" for n in lengths for c in ("_p", "_iso")]))
