"""Company id cleaning and company-name comparison keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_company_id(c: Column) -> Column:
    """Trim, then remove one trailing ``.0``: ``'123.0'`` and ``' 123 '`` give ``'123'``.

    ``'10.05'`` stays as it is; NULL or blank gives NULL; other text is kept.
    """
    trimmed = F.regexp_replace(c, r"^\s+|\s+$", "")
    cleaned = F.regexp_replace(trimmed, r"\.0$", "")
    return F.when(trimmed != "", cleaned)


def exact_name_key(c: Column) -> Column:
    """Lower case with ASCII punctuation and spaces removed."""
    return F.regexp_replace(F.lower(c), r"[\p{Punct} ]", "")


def loose_name_key(c: Column) -> Column:
    """Lower case with spaces removed; punctuation kept."""
    return F.regexp_replace(F.lower(c), " ", "")
