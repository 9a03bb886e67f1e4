"""Reference SQL (DuckDB dialect) stating what some jobs return.

The ``.sql`` files hold two base statements, each a chain of CTEs followed by
a ``-- result`` marker and its final SELECT: ``stage_contacts`` (canonical
phones, names and screening) and ``latest_reply_per_phone`` (the chosen reply
per number). The constants below reuse those CTEs for the jobs derived from
them. Tables are expected as views under their own names.
"""

from __future__ import annotations

from importlib import resources

_MARK = "-- result"


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _ctes(name: str) -> str:
    return _read(name).split(_MARK)[0]


STAGE_CONTACTS = _read("stage_contacts")
LATEST_REPLY_PER_PHONE = _read("latest_reply_per_phone")

_STAGE = _ctes("stage_contacts")
_REPLY_CTES = _ctes("latest_reply_per_phone").replace("WITH keyed AS", "r_keyed AS").replace("FROM keyed", "FROM r_keyed")
_BOTH = _STAGE.rstrip() + ",\n" + _REPLY_CTES + ", staged AS (\n" + STAGE_CONTACTS.split(_MARK)[1] + "\n)\n"

_STATUS = ("CAST(CASE WHEN mode = 0 AND listed THEN 2 WHEN dup THEN 3 ELSE phone_status END AS INTEGER)")

CLASSIFY_PHONES = _STAGE + "SELECT row_no, line, CAST(phone_status AS INTEGER) AS phone_status FROM names4"
STANDARDIZE_PHONES = _STAGE + "SELECT row_no, raw_line, line FROM names4"
STANDARDIZE_NAMES = _STAGE + "SELECT row_no, first_name, last_name FROM names4"
PHONE_JOIN_KEYS = _STAGE + "SELECT row_no, CASE WHEN phone_key <> '' THEN phone_key END AS phone_key FROM names4"
FLAG_DUPLICATE_LINES = _STAGE + "SELECT row_no, dup AS duplicate FROM names4"
FLAG_BLACKLISTED = _STAGE + "SELECT row_no, listed AS blacklisted FROM names4"
RESOLVE_STAGE_STATUS = _STAGE + f"SELECT row_no, {_STATUS} AS line_status FROM names4"
SPLIT_BY_STATUS = _STAGE + f"SELECT row_no, {_STATUS} AS line_status, {_STATUS} = 0 AS pending FROM names4"
SELECT_JOB_ROWS = _STAGE + f"""SELECT row_no, source_id, co_id, original_id, first_name, last_name, line,
       {_STATUS} AS line_status
FROM names4
WHERE source_id = (SELECT source_id FROM contact_rows GROUP BY source_id
                   ORDER BY count(*) DESC, source_id LIMIT 1)"""
ASSIGN_PHONE_REGION = _STAGE + """, foreign_match AS (
    SELECT n.row_no, d.iso, row_number() OVER (PARTITION BY n.row_no ORDER BY length(d.prefix) DESC) AS rk
    FROM names4 n JOIN dial_prefixes d
      ON n.kind = 'foreign' AND NOT starts_with(d.prefix, '1') AND starts_with(n.foreign_digits, d.prefix)
)
SELECT n.row_no, CASE WHEN n.kind = 'foreign' THEN f.iso ELSE n.dom_iso END AS region
FROM names4 n LEFT JOIN foreign_match f ON f.row_no = n.row_no AND f.rk = 1"""

DISTINCT_BLACKLIST = _STAGE + "SELECT number_key FROM blocked WHERE number_key <> ''"

CLEAN_COMPANY_ID = """SELECT c.row_no, x.co_id, x.co_id IS NOT NULL AND x.co_id IN (SELECT CAST(firm_id AS VARCHAR) FROM firms)
       AS matches_firm
FROM contact_rows c,
     LATERAL (SELECT CASE WHEN regexp_replace(c.co_id, '^\\s+|\\s+$', '', 'g') <> ''
                          THEN regexp_replace(regexp_replace(c.co_id, '^\\s+|\\s+$', '', 'g'), '\\.0$', '') END AS co_id) x"""

COMPANY_ALIASES = """SELECT DISTINCT firm_id, company_name FROM (
    SELECT firm_id, name AS company_name FROM firms
    UNION ALL SELECT firm_id, alias FROM firm_aliases) u
WHERE company_name IS NOT NULL AND firm_id IS NOT NULL"""

COMPANY_NAME_KEYS = f"""SELECT firm_id, company_name,
       regexp_replace(lower(company_name), '[!-/:-@\\[-`{{-~ ]', '', 'g') AS exact_key,
       replace(lower(company_name), ' ', '') AS loose_key
FROM ({COMPANY_ALIASES}) a"""

EPOCH_MILLIS_TO_UTC = """SELECT row_no, epoch_us(received_at) // 1000 AS ms,
       strftime(make_timestamp((epoch_us(received_at) // 1000) * 1000), '%Y-%m-%d %H:%M:%S') AS utc_text
FROM contact_rows"""

READ_DATABASE_TABLE = "SELECT reply_id, phone, http_status, body, fetched_at FROM phone_replies"

LATEST_JOB = "SELECT source_id, job_name FROM job_runs ORDER BY source_id DESC LIMIT 1"

REGISTER_JOB = """SELECT job_name, arg_min(source_id, (opened_at, source_id)) AS source_id
FROM job_runs GROUP BY job_name"""

_USABLE = "FROM chosen WHERE usable"
_J = "json_extract_string(body, '{}')"


def _s(path: str, alias: str) -> str:
    return f"json_extract_string(body, '{path}') AS {alias}"


def _typed(path: str, alias: str, sql_type: str) -> str:
    return f"CAST(json_extract(body, '{path}') AS {sql_type}) AS {alias}"


_LINE_ATTRS = [_s("$.id", "response_id"), _s("$.country_calling_code", "country_calling_code"),
               _s("$.line_type", "line_type"), _s("$.carrier", "carrier"),
               _typed("$.is_prepaid", "is_prepaid", "BOOLEAN"), _typed("$.is_commercial", "is_commercial", "BOOLEAN")]
_OWNER = [_s(f"$.belongs_to[0].{src}", dst) for src, dst in (
    ("id", "owner_id"), ("type", "owner_type"), ("name", "owner_name"), ("firstname", "owner_firstname"),
    ("middlename", "owner_middlename"), ("lastname", "owner_lastname"), ("age_range", "owner_age_range"),
    ("gender", "owner_gender"), ("link_to_phone_start_date", "owner_start_date"))]
_ADDRESS = [_s(f"$.current_addresses[0].{src}", dst) for src, dst in (
    ("id", "current_address_id"), ("location_type", "current_address_type"),
    ("street_line_1", "current_street_line1"), ("street_line_2", "current_street_line2"),
    ("postal_code", "current_postal_code"), ("zip4", "current_zip4"), ("state_code", "current_state_code"),
    ("country_code", "current_country_code"))] + [
    _typed("$.current_addresses[0].lat_long.latitude", "current_latitude", "DOUBLE"),
    _typed("$.current_addresses[0].lat_long.longitude", "current_longitude", "DOUBLE"),
    _s("$.current_addresses[0].lat_long.accuracy", "current_address_accuracy"),
    _typed("$.current_addresses[0].is_active", "current_address_active", "BOOLEAN"),
    _s("$.current_addresses[0].delivery_point", "current_address_delivery_point"),
    _s("$.current_addresses[0].link_to_person_start_date", "current_address_in_use")]
_HISTORY = ["""CASE WHEN json_array_length(body, '$.historical_addresses') > 0 THEN array_to_string(list_transform(
        json_extract(body, '$.historical_addresses[*].lat_long'),
        lambda x: concat_ws('_', CAST(CAST(json_extract(x, '$.latitude') AS DOUBLE) AS VARCHAR),
                            CAST(CAST(json_extract(x, '$.longitude') AS DOUBLE) AS VARCHAR))), ', ') END
        AS historical_addresses"""]
_ASSOC = [_s(f"$.associated_people[{i}].{src}", f"assoc{i + 1}_{dst}") for i in (0, 1) for src, dst in (
    ("id", "person_id"), ("name", "name"), ("firstname", "firstname"), ("middlename", "middlename"),
    ("lastname", "lastname"), ("relation", "relation"))]
_ALTERNATE = ["""CASE WHEN json_array_length(body, '$.alternate_phones') > 0
        THEN array_to_string(json_extract_string(body, '$.alternate_phones[*]'), ', ') END AS alternate_phones"""]
_WARN = [_s("$.warnings[0]", "warnings"), _s("$.error[0]", "errors")]


def _flat(cols: list[str]) -> str:
    return _ctes("latest_reply_per_phone") + "SELECT phone_key, " + ",\n       ".join(cols) + "\n" + _USABLE


PARSE_LINE_ATTRIBUTES = _flat(_LINE_ATTRS)
FLATTEN_OWNER = _flat(_OWNER)
FLATTEN_CURRENT_ADDRESS = _flat(_ADDRESS)
JOIN_ADDRESS_HISTORY = _flat(_HISTORY)
FLATTEN_ASSOCIATES = _flat(_ASSOC)
JOIN_ALTERNATE_PHONES = _flat(_ALTERNATE)
FIRST_WARNING_AND_ERROR = _flat(_WARN)
NORMALIZE_MISSING = _flat([
    "CASE WHEN json_extract_string(body, '$.belongs_to[0].name') NOT IN ('', 'NULL') "
    "THEN json_extract_string(body, '$.belongs_to[0].name') END AS owner_name",
    "CASE WHEN json_extract_string(body, '$.belongs_to[0].type') NOT IN ('', 'NULL') "
    "THEN json_extract_string(body, '$.belongs_to[0].type') END AS owner_type",
    "CASE WHEN json_extract_string(body, '$.line_type') NOT IN ('', 'NULL') "
    "THEN json_extract_string(body, '$.line_type') END AS line_type",
    _typed("$.is_prepaid", "is_prepaid", "BOOLEAN")])
CLASSIFY_LINE_TYPE = _flat([
    _s("$.line_type", "line_type"),
    """CASE WHEN json_extract_string(body, '$.line_type') IN ('Landline', 'FixedVOIP') THEN 'OFFICE LINE'
            WHEN json_extract_string(body, '$.line_type') IN ('Mobile', 'NonFixedVOIP') THEN 'MOBILE LINE'
            WHEN json_extract_string(body, '$.line_type') = 'TollFree' THEN 'TOLLFREE'
            ELSE 'CHECK DATA' END AS line_class"""])

_PENDING_REPLY = _BOTH + """, looked AS (
    SELECT s.*, c.reply_id, c.http_status, c.usable, c.body, j.login_id,
           CASE WHEN c.phone_key IS NULL THEN 'no_reply'
                WHEN c.http_status IS NULL THEN 'no_response'
                WHEN c.http_status <> 200 THEN 'http_' || CAST(c.http_status AS VARCHAR)
                WHEN NOT c.usable THEN 'bad_body' END AS error
    FROM staged s
    LEFT JOIN chosen c ON c.phone_key = (
        CASE WHEN length(regexp_replace(s.line, '[^0-9]', '', 'g')) = 11
                  AND starts_with(regexp_replace(s.line, '[^0-9]', '', 'g'), '1')
             THEN substr(regexp_replace(s.line, '[^0-9]', '', 'g'), 2)
             ELSE regexp_replace(s.line, '[^0-9]', '', 'g') END)
    LEFT JOIN job_runs j ON j.source_id = s.source_id
    WHERE s.line_status = 0
)
"""

ERROR_LEDGER = _PENDING_REPLY + "SELECT row_no, source_id, login_id, error FROM looked WHERE error IS NOT NULL"
SPLIT_BY_HTTP_STATUS = _PENDING_REPLY + """SELECT row_no, http_status, coalesce(http_status = 200, false) AS parsed
FROM looked WHERE reply_id IS NOT NULL"""
FETCH_MISSING_RESPONSES = _PENDING_REPLY + """SELECT k AS phone_key, count(*) AS contacts FROM (
    SELECT CASE WHEN length(regexp_replace(line, '[^0-9]', '', 'g')) = 11
                     AND starts_with(regexp_replace(line, '[^0-9]', '', 'g'), '1')
                THEN substr(regexp_replace(line, '[^0-9]', '', 'g'), 2)
                ELSE regexp_replace(line, '[^0-9]', '', 'g') END AS k
    FROM looked) p
WHERE k <> '' AND k NOT IN (SELECT phone_key FROM r_keyed WHERE usable)
GROUP BY k"""

_CLEAN_CO = ("CASE WHEN regexp_replace(co_id, '^\\s+|\\s+$', '', 'g') <> '' THEN "
             "regexp_replace(regexp_replace(co_id, '^\\s+|\\s+$', '', 'g'), '\\.0$', '') END")
ENRICH_FROM_RESPONSES = _PENDING_REPLY + (
    f"SELECT login_id, row_no, source_id, {_CLEAN_CO} AS co_id, original_id, first_name, last_name, full_name, "
    "line, http_status,\n       "
    + ",\n       ".join(_LINE_ATTRS + _OWNER + _ADDRESS + _HISTORY + _ASSOC + _ALTERNATE + _WARN)
    + "\nFROM looked WHERE error IS NULL")


LOOKUP_PLAN_PER_JOB = _PENDING_REPLY + """, per_key AS (
    SELECT source_id,
           CASE WHEN length(regexp_replace(line, '[^0-9]', '', 'g')) = 11
                     AND starts_with(regexp_replace(line, '[^0-9]', '', 'g'), '1')
                THEN substr(regexp_replace(line, '[^0-9]', '', 'g'), 2)
                ELSE regexp_replace(line, '[^0-9]', '', 'g') END AS k,
           count(*) AS n
    FROM looked GROUP BY 1, 2
), usable_keys AS (SELECT DISTINCT phone_key FROM r_keyed WHERE usable AND phone_key <> '')
SELECT source_id, sum(n) AS pending_rows,
       count(*) FILTER (WHERE k <> '') AS lookup_keys,
       count(*) FILTER (WHERE k <> '' AND k IN (SELECT phone_key FROM usable_keys)) AS keys_with_reply,
       count(*) FILTER (WHERE k <> '' AND k NOT IN (SELECT phone_key FROM usable_keys)) AS keys_to_fetch,
       count(*) FILTER (WHERE k <> '' AND k NOT IN (SELECT phone_key FROM usable_keys)) / 36000.0 AS fetch_hours
FROM per_key GROUP BY source_id"""


CARRIER_MIX_PER_FIRM = _PENDING_REPLY + f"""SELECT {_CLEAN_CO} AS co_id,
       json_extract_string(body, '$.carrier') AS carrier,
       CASE WHEN json_extract_string(body, '$.line_type') IN ('Landline', 'FixedVOIP') THEN 'OFFICE LINE'
            WHEN json_extract_string(body, '$.line_type') IN ('Mobile', 'NonFixedVOIP') THEN 'MOBILE LINE'
            WHEN json_extract_string(body, '$.line_type') = 'TollFree' THEN 'TOLLFREE'
            ELSE 'CHECK DATA' END AS line_class,
       count(*) AS contacts
FROM looked WHERE error IS NULL
GROUP BY 1, 2, 3"""


def oracle_statements() -> dict[str, str]:
    """Job name -> DuckDB statement."""
    return {
        "stage_contacts": STAGE_CONTACTS,
        "classify_phones": CLASSIFY_PHONES,
        "standardize_phones": STANDARDIZE_PHONES,
        "standardize_names": STANDARDIZE_NAMES,
        "phone_join_keys": PHONE_JOIN_KEYS,
        "flag_duplicate_lines": FLAG_DUPLICATE_LINES,
        "flag_blacklisted": FLAG_BLACKLISTED,
        "resolve_stage_status": RESOLVE_STAGE_STATUS,
        "split_by_status": SPLIT_BY_STATUS,
        "assign_phone_region": ASSIGN_PHONE_REGION,
        "distinct_blacklist": DISTINCT_BLACKLIST,
        "clean_company_id": CLEAN_COMPANY_ID,
        "company_aliases": COMPANY_ALIASES,
        "company_name_keys": COMPANY_NAME_KEYS,
        "read_database_table": READ_DATABASE_TABLE,
        "epoch_millis_to_utc": EPOCH_MILLIS_TO_UTC,
        "register_job": REGISTER_JOB,
        "latest_reply_per_phone": LATEST_REPLY_PER_PHONE,
        "parse_line_attributes": PARSE_LINE_ATTRIBUTES,
        "flatten_owner": FLATTEN_OWNER,
        "flatten_current_address": FLATTEN_CURRENT_ADDRESS,
        "join_address_history": JOIN_ADDRESS_HISTORY,
        "flatten_associates": FLATTEN_ASSOCIATES,
        "join_alternate_phones": JOIN_ALTERNATE_PHONES,
        "first_warning_and_error": FIRST_WARNING_AND_ERROR,
        "normalize_missing": NORMALIZE_MISSING,
        "classify_line_type": CLASSIFY_LINE_TYPE,
        "error_ledger": ERROR_LEDGER,
        "split_by_http_status": SPLIT_BY_HTTP_STATUS,
        "enrich_from_responses": ENRICH_FROM_RESPONSES,
    }
