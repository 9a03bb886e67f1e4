"""Stored lookup replies: choosing one per number and flattening its body.

A number can have several replies (retries after refusals, later refreshes,
re-deliveries). The chosen reply of a key is the latest usable 200 (a body
that parses as a JSON object), else the latest reply of any status; ties on
time go to the larger ``reply_id``. The choice is one grouped ``max`` over an
ordering struct, which Spark aggregates partially on the map side, so a number
with very many replies never gathers them in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineproof.functions.phones import number_key
from lineproof.schemas import REPLY_BODY

CHOSEN_COLUMNS = ["phone_key", "reply_id", "http_status", "fetched_at", "usable", "body"]


def is_json_object(body: Column) -> Column:
    """True when the text parses as a JSON object (NULL and other JSON are false)."""
    return F.coalesce(F.json_object_keys(body).isNotNull(), F.lit(False))


def with_reply_key(replies: DataFrame) -> DataFrame:
    """Add ``phone_key`` and ``usable`` (a 200 whose body is a JSON object)."""
    usable = F.coalesce(F.col("http_status") == 200, F.lit(False)) & is_json_object(F.col("body"))
    return (replies.withColumn("phone_key", number_key(F.col("phone")))
            .withColumn("usable", usable))


def latest_reply_per_phone(replies: DataFrame, cutoff: Column | None = None, body: bool = True) -> DataFrame:
    """One chosen reply per non-empty key (``CHOSEN_COLUMNS``).

    ``cutoff`` restricts the choice to replies fetched at or before it.
    Without ``body`` that column is left out, and no text is sorted or shuffled.
    """
    keyed = with_reply_key(replies)
    if cutoff is not None:
        keyed = keyed.where(F.col("fetched_at") <= cutoff)
    return best_of_number(keyed.where(F.col("phone_key").isNotNull()), body)


def best_of_number(keyed: DataFrame, body: bool = True) -> DataFrame:
    """The reply to choose among those of each ``phone_key`` (``CHOSEN_COLUMNS``, without ``body`` if not wanted)."""
    text = ["body"] if body else []
    best = F.max(F.struct("usable", "fetched_at", "reply_id", "http_status", *text)).alias("best")
    return (keyed.groupBy("phone_key").agg(best)
            .select("phone_key", "best.reply_id", "best.http_status", "best.fetched_at",
                    "best.usable", *[f"best.{c}" for c in text]))


def unreadable_replies(replies: DataFrame) -> DataFrame:
    """``(reply_id, phone_key, fetched_at, error)`` of each 200 whose body is not a JSON object, once per reply."""
    bad = with_reply_key(replies).where((F.col("http_status") == 200) & ~F.col("usable"))
    return (bad.groupBy("reply_id").agg(F.min("phone_key").alias("phone_key"), F.min("fetched_at").alias("fetched_at"))
            .withColumn("error", F.lit("bad_body")))


def parse_body(chosen: DataFrame) -> DataFrame:
    """Add the parsed body struct ``j`` (only usable replies are parsed)."""
    return chosen.withColumn("j", F.when(F.col("usable"), F.from_json("body", REPLY_BODY)))


def _first(arr: str) -> Column:
    return F.get(F.col(f"j.{arr}"), 0)


def _second(arr: str) -> Column:
    return F.get(F.col(f"j.{arr}"), 1)


def line_attribute_columns() -> list[Column]:
    return [F.col("j.id").alias("response_id"), F.col("j.country_calling_code").alias("country_calling_code"),
            F.col("j.line_type").alias("line_type"), F.col("j.carrier").alias("carrier"),
            F.col("j.is_prepaid").alias("is_prepaid"), F.col("j.is_commercial").alias("is_commercial")]


def owner_columns() -> list[Column]:
    o = _first("belongs_to")
    fields = [("id", "owner_id"), ("type", "owner_type"), ("name", "owner_name"),
              ("firstname", "owner_firstname"), ("middlename", "owner_middlename"),
              ("lastname", "owner_lastname"), ("age_range", "owner_age_range"),
              ("gender", "owner_gender"), ("link_to_phone_start_date", "owner_start_date")]
    return [o.getField(src).alias(dst) for src, dst in fields]


def current_address_columns() -> list[Column]:
    a = _first("current_addresses")
    ll = a.getField("lat_long")
    return [a.getField("id").alias("current_address_id"),
            a.getField("location_type").alias("current_address_type"),
            a.getField("street_line_1").alias("current_street_line1"),
            a.getField("street_line_2").alias("current_street_line2"),
            a.getField("postal_code").alias("current_postal_code"),
            a.getField("zip4").alias("current_zip4"),
            a.getField("state_code").alias("current_state_code"),
            a.getField("country_code").alias("current_country_code"),
            ll.getField("latitude").alias("current_latitude"),
            ll.getField("longitude").alias("current_longitude"),
            ll.getField("accuracy").alias("current_address_accuracy"),
            a.getField("is_active").alias("current_address_active"),
            a.getField("delivery_point").alias("current_address_delivery_point"),
            a.getField("link_to_person_start_date").alias("current_address_in_use")]


def _join_nonempty(arr: Column, sep: str = ", ") -> Column:
    return F.when(F.size(arr) > 0, F.array_join(arr, sep))


def plain_decimal(number: Column) -> Column:
    """The shortest decimal text of a number, never with an exponent."""
    text = number.cast("string")
    digits = F.regexp_replace(text.cast("decimal(38,20)").cast("string"), "0+$", "")
    return F.when(text.contains("E"), F.regexp_replace(digits, "\\.$", ".0")).otherwise(text)


def address_history_column() -> Column:
    """Past addresses as ``lat_lon`` pairs joined by ``', '``; NULL when none has coordinates."""
    at = lambda h, axis: h.getField("lat_long").getField(axis)
    placed = F.filter(F.col("j.historical_addresses"),
                      lambda h: at(h, "latitude").isNotNull() & at(h, "longitude").isNotNull())
    pairs = F.transform(placed, lambda h: F.concat_ws("_", plain_decimal(at(h, "latitude")), plain_decimal(at(h, "longitude"))))
    return _join_nonempty(pairs).alias("historical_addresses")


def associate_columns() -> list[Column]:
    cols = []
    for tag, person in (("assoc1", _first("associated_people")), ("assoc2", _second("associated_people"))):
        for src, dst in (("id", "person_id"), ("name", "name"), ("firstname", "firstname"),
                         ("middlename", "middlename"), ("lastname", "lastname"), ("relation", "relation")):
            cols.append(person.getField(src).alias(f"{tag}_{dst}"))
    return cols


def alternate_phones_column() -> Column:
    return _join_nonempty(F.col("j.alternate_phones")).alias("alternate_phones")


def warning_error_columns() -> list[Column]:
    return [_first("warnings").alias("warnings"), _first("error").alias("errors")]


def flattened_reply_columns() -> list[Column]:
    """All reply-derived columns of the enriched row, in published order."""
    return (line_attribute_columns() + owner_columns() + current_address_columns()
            + [address_history_column()] + associate_columns() + [alternate_phones_column()]
            + warning_error_columns())
