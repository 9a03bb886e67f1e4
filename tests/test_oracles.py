"""Every job with a DuckDB statement returns the same rows as that statement."""

from __future__ import annotations

import math

import duckdb
import pandas as pd
import pytest

from lineproof import queries as Q
from lineproof.oracles import oracle_statements
from lineproof.tables import TABLE_NAMES

# ``fetch_missing_responses`` here is the work list of numbers to fetch; the
# fetch itself needs a provider and is tested apart.
STATEMENTS = oracle_statements()


def _value(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if hasattr(v, "item"):
        return _value(v.item())
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    df = df.astype(object).where(pd.notna(df), None)
    rows = [tuple(_value(v) for v in r) for r in df.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module")
def duck(small):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{small}/{name}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_equals_its_statement(spark, small, duck, name):
    got = getattr(Q, name)(spark, small).toPandas()
    want = duck.execute(STATEMENTS[name]).df()
    assert list(got.columns) == list(want.columns)
    assert _rows(got) == _rows(want)
