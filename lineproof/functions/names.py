"""Splitting typed full names into first and last name, as column expressions.

Rules, in order: collapse white space; remove double-quoted nicknames and
parenthesised notes; turn ``Last, Rest`` into ``Rest Last`` unless the part
after the comma holds only suffixes (then it is dropped); drop leading
titles and trailing suffixes; the first word is the first name and the final
word, with the surname particles directly before it, is the last name.
Middle names and initials fall away. Case and accents are kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Honorifics dropped from the start of a name (any case, optional period).
TITLES = ("mr", "mrs", "ms", "miss", "dr", "prof", "rev", "sir")
# Generational and professional suffixes dropped from the end of a name.
SUFFIXES = ("jr", "sr", "ii", "iii", "iv", "phd", "md", "esq")
# Surname particles kept with the final word when they directly precede it.
PARTICLES = ("van", "von", "der", "den", "de", "la", "le", "da", "di", "du", "del", "dos")

_SUFFIX_ALT = "|".join(SUFFIXES)
_TITLE_ALT = "|".join(TITLES)
_ONLY_SUFFIXES = rf"(?i)^[\s,]*((?:{_SUFFIX_ALT})\.?[\s,]*)*$"
_LEADING_TITLES = rf"(?i)^(?:(?:{_TITLE_ALT})\.?(?:\s+|$))+"
_TRAILING_SUFFIXES = rf"(?i)(?:(?:^|\s+)(?:{_SUFFIX_ALT})\.?)+$"


def _squash(c: Column) -> Column:
    return F.trim(F.regexp_replace(c, r"\s+", " "))


_PARTICLE_ALT = "|".join(PARTICLES)
# The last word with the particle words directly before it.
_LAST_WITH_PARTICLES = rf"(?:^| )((?:(?i:{_PARTICLE_ALT}) )*[^ ]+)$"


def clean_name(full_name: Column) -> Column:
    """The kept words of a typed name joined by single spaces (empty when none)."""
    s = _squash(full_name)
    s = _squash(F.regexp_replace(s, r'"[^"]*"|\([^)]*\)', " "))
    parts = F.split(s, ",", 2)
    head, tail = F.get(parts, 0), F.get(parts, 1)
    reordered = (F.when(tail.isNull(), head)
                 .when(tail.rlike(_ONLY_SUFFIXES), head)
                 .otherwise(F.concat_ws(" ", tail, head)))
    s = _squash(F.regexp_replace(reordered, ",", " "))
    s = F.regexp_replace(s, _LEADING_TITLES, "")
    return _squash(F.regexp_replace(s, _TRAILING_SUFFIXES, ""))


def name_words(full_name: Column) -> Column:
    """The kept words of a typed name, as an array (empty when none)."""
    s = clean_name(full_name)
    return F.when(s != "", F.split(s, " ")).otherwise(F.array().cast("array<string>"))


def first_last_of_text(text: Column) -> tuple[Column, Column]:
    """First and last name from cleaned text (``clean_name``), by two regular expressions.

    The first word is the first name; the last name is the final word with
    the particles directly before it, never reaching back to the first word.
    """
    first = F.regexp_extract(text, r"^([^ ]+)", 1)
    rest = F.regexp_extract(text, r"^[^ ]+ (.+)$", 1)
    last = F.regexp_extract(rest, _LAST_WITH_PARTICLES, 1)
    return F.when(first != "", first), F.when(last != "", last)
