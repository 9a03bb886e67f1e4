"""Declared schemas: the lookup reply body and the stored tables' columns."""

from __future__ import annotations

from pyspark.sql import types as T

S, D, B = T.StringType(), T.DoubleType(), T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


OWNER = _struct(("id", S), ("type", S), ("name", S), ("firstname", S), ("middlename", S),
                ("lastname", S), ("age_range", S), ("gender", S), ("link_to_phone_start_date", S))

ADDRESS = _struct(("id", S), ("location_type", S), ("street_line_1", S), ("street_line_2", S),
                  ("postal_code", S), ("zip4", S), ("state_code", S), ("country_code", S),
                  ("lat_long", _struct(("latitude", D), ("longitude", D), ("accuracy", S))),
                  ("is_active", B), ("delivery_point", S), ("link_to_person_start_date", S))

PAST_ADDRESS = _struct(("lat_long", _struct(("latitude", D), ("longitude", D))))

ASSOCIATE = _struct(("id", S), ("name", S), ("firstname", S), ("middlename", S), ("lastname", S),
                    ("relation", S))

REPLY_BODY = _struct(
    ("id", S), ("country_calling_code", S), ("line_type", S), ("carrier", S),
    ("is_prepaid", B), ("is_commercial", B),
    ("belongs_to", T.ArrayType(OWNER)),
    ("current_addresses", T.ArrayType(ADDRESS)),
    ("historical_addresses", T.ArrayType(PAST_ADDRESS)),
    ("associated_people", T.ArrayType(ASSOCIATE)),
    ("alternate_phones", T.ArrayType(S)),
    ("warnings", T.ArrayType(S)),
    ("error", T.ArrayType(S)),
)

REPLIES = _struct(("reply_id", T.LongType()), ("phone", S), ("http_status", T.IntegerType()),
                  ("body", S), ("fetched_at", T.TimestampType()))

CONTACT_ROWS = _struct(("row_no", T.LongType()), ("source_id", T.LongType()), ("co_id", S),
                       ("original_id", S), ("full_name", S), ("line", S),
                       ("received_at", T.TimestampType()))
