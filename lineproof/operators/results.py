"""Publishing classified contacts: status display names and line classes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineproof.functions.labels import line_class
from lineproof.session import bounded_broadcast

RESULT_COLUMNS = ["row_no", "source_id", "co_id", "original_id", "first_name", "last_name", "line",
                  "line_type", "line_status", "line_class", "display_name"]

RESULT_SCHEMA = ("row_no bigint, source_id bigint, co_id string, original_id string, first_name string, "
                 "last_name string, line string, line_type string, line_status int, line_class string, "
                 "display_name string")

ANALYSIS_COLUMNS = ["row_no", "source_id", "co_id", "original_id", "first_name", "last_name", "full_name",
                    "line", "http_status", "country_calling_code", "line_type", "carrier", "is_prepaid",
                    "is_commercial", "owner_type", "owner_name", "assoc1_name", "warnings",
                    "owner_confidence", "sec_confidence", "phone_confidence", "company_name_confidence",
                    "tier", "line_status"]

# Status code tables hold a few dozen codes.
STATUS_TABLE_MAX_ROWS = 10_000


def label_statuses(classified: DataFrame, statuses: DataFrame) -> DataFrame:
    """Inner-join display names; codes without a name drop out."""
    names = bounded_broadcast(statuses.select("line_status", "display_name"), STATUS_TABLE_MAX_ROWS)
    return classified.join(names, "line_status", "inner")


def finalize_results(analysis: DataFrame, statuses: DataFrame) -> DataFrame:
    """The published result rows (``RESULT_COLUMNS``)."""
    labelled = label_statuses(analysis, statuses).withColumn("line_class", line_class(F.col("line_type")))
    return labelled.select(*RESULT_COLUMNS)
