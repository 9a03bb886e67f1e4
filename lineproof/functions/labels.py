"""Small value mappings used by the rules and the published results."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Coarse line classes of the published results.
OFFICE_TYPES = ("Landline", "FixedVOIP")
MOBILE_TYPES = ("Mobile", "NonFixedVOIP")
TOLL_FREE = "TollFree"


def line_class(line_type: Column) -> Column:
    """Map the provider's line type to OFFICE LINE, MOBILE LINE, TOLLFREE or CHECK DATA."""
    return (F.when(line_type.isin(*OFFICE_TYPES), F.lit("OFFICE LINE"))
            .when(line_type.isin(*MOBILE_TYPES), F.lit("MOBILE LINE"))
            .when(line_type == TOLL_FREE, F.lit("TOLLFREE"))
            .otherwise(F.lit("CHECK DATA")))


def missing_as_null(c: Column) -> Column:
    """NULL for NULL, empty text or the word ``NULL``; other values unchanged."""
    return F.when(~c.isin("", "NULL"), c)


def millis_to_utc_text(ms: Column) -> Column:
    """Epoch milliseconds as ``yyyy-MM-dd HH:mm:ss`` in UTC, whatever the session zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.date_format(F.timestamp_add("MILLISECOND", ms, epoch), "yyyy-MM-dd HH:mm:ss")


def timestamp_to_millis(ts: Column) -> Column:
    """Whole milliseconds since the epoch; the sub-millisecond part is dropped."""
    return F.unix_millis(ts)
