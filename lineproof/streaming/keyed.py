"""Duplicate screening of a contact stream with keyed state.

Whether a row is a duplicate depends only on how many rows of its job share
its canonical line. A streaming ``applyInPandasWithState`` stage keyed by
``(source_id, line)`` keeps, per key, the number of rows seen (capped at two)
and, while the key has a single row, that row itself. Each micro-batch then
emits its new rows with the key's count, plus the earlier lone row when the
key gains a second row (it becomes a duplicate and must be revised). The
state is constant-size per key, a key's rows arrive as a chunked iterator of
pandas frames (a placeholder number repeated millions of times never sits in
memory whole), and the history of earlier batches is never rescanned.

Rows without a canonical line are never duplicates and bypass the state.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from lineproof.operators import staging as S
from lineproof.plans.incremental import RECEIVED_COLUMNS

cloudpickle.register_pickle_by_value(sys.modules[__name__])

COUNTED_SCHEMA = ("row_no long, source_id long, co_id string, original_id string, full_name string, "
                  "raw_line string, line string, phone_status int, received_at timestamp, rows long")
STATE_SCHEMA = ("rows long, row_no long, co_id string, original_id string, full_name string, raw_line string, "
                "phone_status int, received_at timestamp")
_LONE_FIELDS = ["row_no", "co_id", "original_id", "full_name", "raw_line", "phone_status", "received_at"]
_OUT = [c.split()[0] for c in COUNTED_SCHEMA.split(", ")]


def _with_rows(pdf: pd.DataFrame, rows: int) -> pd.DataFrame:
    pdf["rows"] = rows
    return pdf


def count_key(key: tuple, chunks: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Emit the key's new rows (and a revised lone row) with the rows seen so far, capped at 2."""
    prior = state.get if state.exists else None
    prior_rows = prior[0] if prior is not None else 0
    seen = prior_rows
    held = None
    for pdf in chunks:
        n = len(pdf)
        if n == 0:
            continue
        seen += n
        if seen < 2:
            held = pdf
            continue
        if prior_rows == 1:
            source_id, line = key
            lone = dict(zip(_LONE_FIELDS, prior[1:]), source_id=source_id, line=line)
            yield _with_rows(pd.DataFrame([lone], columns=_OUT[:-1]), 2)
            prior_rows = 2
        if held is not None:
            yield _with_rows(held, 2)
            held = None
        yield _with_rows(pdf, 2)
    if held is not None:
        record = held.to_dict("records")[0]
        state.update((1, *[None if pd.isna(record[f]) else record[f] for f in _LONE_FIELDS]))
        yield _with_rows(held, 1)
    elif seen >= 2 and (prior is None or prior[0] < 2):
        state.update((2, None, None, None, None, None, None, None))


def counted_rows(rows: DataFrame, dial_plan: DataFrame) -> DataFrame:
    """Streaming rows with canonical phones and ``rows``: the key's count so far (NULL without a line)."""
    received_at = F.col("received_at") if "received_at" in rows.columns else F.lit(None).cast("timestamp")
    phoned = S.canonical_phones(rows.select("row_no", "source_id", "co_id", "original_id", "full_name", "line",
                                            received_at.alias("received_at")), dial_plan).select(*RECEIVED_COLUMNS)
    keyed = phoned.where(F.col("line").isNotNull()).groupBy("source_id", "line").applyInPandasWithState(
        count_key, COUNTED_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)
    lineless = phoned.where(F.col("line").isNull()).withColumn("rows", F.lit(None).cast("long"))
    return keyed.unionByName(lineless)
