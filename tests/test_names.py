"""Splitting typed full names into first and last name."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from lineproof.functions import names as N
from lineproof.operators import staging as S

# Names made up for the test: typed full name, first name, last name.
CASES = [
    ("Dr. John Q. Smith Jr.", "John", "Smith"),
    ("Peter van der Berg", "Peter", "van der Berg"),
    ("Smith, John", "John", "Smith"),
    ("Smith, John A.", "John", "Smith"),
    ("John Smith, Jr.", "John", "Smith"),
    ("John Smith, PhD", "John", "Smith"),
    ('Robert "Bob" Jones', "Robert", "Jones"),
    ("Mary (call after 5) Lee", "Mary", "Lee"),
    ("  MRS.   ANNA   DE LA CRUZ  ", "ANNA", "DE LA CRUZ"),
    ("José García", "José", "García"),
    ("Madonna", "Madonna", None),
    ("Mr.", None, None),
    ("", None, None),
    ("   ", None, None),
    (None, None, None),
    ("Sir Elton Hercules John III", "Elton", "John"),
    ("Anna-Lena O'Neil", "Anna-Lena", "O'Neil"),
    ("王小明", "王小明", None),
]


@pytest.fixture(scope="module")
def split(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "row_no long, full_name string")
    return {r.row_no: r for r in S.standardize_names(df).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_name_case(split, i):
    typed, first, last = CASES[i]
    assert (split[i].first_name, split[i].last_name) == (first, last), typed


# An independent reading of the splitting rules in plain Python, used as a
# brute-force check over every name of a real table.
_TITLES = {"mr", "mrs", "ms", "miss", "dr", "prof", "rev", "sir"}
_SUFFIXES = {"jr", "sr", "ii", "iii", "iv", "phd", "md", "esq"}
_PARTICLES = {"van", "von", "der", "den", "de", "la", "le", "da", "di", "du", "del", "dos"}


def _bare(word: str) -> str:
    return word[:-1].lower() if word.endswith(".") else word.lower()


def split_name(full):
    if full is None:
        return None, None
    s = " ".join(full.split())
    s = " ".join(re.sub(r'"[^"]*"|\([^)]*\)', " ", s).split())
    if "," in s:
        head, tail = s.split(",", 1)
        tail_words = [w for w in re.split(r"[\s,]+", tail) if w]
        if all(_bare(w) in _SUFFIXES for w in tail_words):
            s = head
        else:
            s = tail + " " + head
    words = s.replace(",", " ").split()
    while words and _bare(words[0]) in _TITLES:
        words = words[1:]
    while words and _bare(words[-1]) in _SUFFIXES:
        words = words[:-1]
    if not words:
        return None, None
    if len(words) == 1:
        return words[0], None
    last = [words[-1]]
    i = len(words) - 2
    while i >= 1 and words[i].lower() in _PARTICLES:
        last.insert(0, words[i])
        i -= 1
    return words[0], " ".join(last)


def test_names_match_plain_python_over_a_table(spark, medium):
    contacts = spark.read.parquet(f"{medium}/contact_rows.parquet").select("row_no", "full_name")
    got = {r.row_no: (r.first_name, r.last_name) for r in S.standardize_names(contacts).collect()}
    want = {r.row_no: split_name(r.full_name) for r in contacts.collect()}
    bad = [(k, want[k], got[k]) for k in want if want[k] != got[k]]
    assert not bad, bad[:5]


def test_whitespace_only_and_quotes(spark):
    df = spark.createDataFrame([('"Nick"',), ("(note)",)], "full_name string")
    words = df.select(F.size(N.name_words(F.col("full_name"))).alias("n")).collect()
    assert [r.n for r in words] == [0, 0]
