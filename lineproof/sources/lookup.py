"""Fetching missing replies from the lookup provider within its call budget.

The keys to fetch are spread over a fixed number of tasks, and each task
makes at most a whole number of calls per second, ``floor(calls_per_second /
tasks)``, evenly spaced; so no second ever holds more calls than the budget,
however the tasks are scheduled. A refused
call (429 or a 5xx) is retried after an exponentially growing pause; every
reply, refusals included, is returned with its fetch time so that it can be
appended to the reply table.

The fetch is a side effect inside tasks: if Spark re-runs a task, its keys
are fetched again (at-least-once). The replies are written once, right after
the fetch, and everything downstream reads the written copy; speculative
execution must stay off for these tasks.
"""

from __future__ import annotations

import sys
import time
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FETCHED_SCHEMA = "phone string, http_status int, body string, fetched_at timestamp"
RETRY_STATUSES = frozenset({429, 500, 502, 503, 504})

# A provider takes a number key and returns (http status or None, body text or None).
Provider = Callable[[str], tuple]


def _fetch_partition(provider: Provider, per_task_calls: int, max_attempts: int,
                     backoff_seconds: float) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    interval = 1.0 / per_task_calls

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        next_call = time.monotonic()
        for batch in batches:
            out = []
            for key in batch["phone_key"]:
                for attempt in range(max_attempts):
                    pause = next_call - time.monotonic()
                    if pause > 0:
                        time.sleep(pause)
                    next_call = max(next_call, time.monotonic()) + interval
                    try:
                        status, body = provider(key)
                    except Exception:  # a network failure is recorded as no response
                        status, body = None, None
                    out.append((key, status, body, datetime.now(timezone.utc).replace(tzinfo=None)))
                    if status is not None and status not in RETRY_STATUSES:
                        break
                    next_call += backoff_seconds * (2 ** attempt)
            yield pd.DataFrame(out, columns=["phone", "http_status", "body", "fetched_at"])

    return run


def fetch_replies(keys: DataFrame, provider: Provider, calls_per_second: int = 10, tasks: int = 5,
                  max_attempts: int = 4, backoff_seconds: float = 0.5) -> DataFrame:
    """Replies for every ``phone_key`` of ``keys``, fetched within ``calls_per_second`` overall."""
    tasks = max(1, min(tasks, int(calls_per_second)))
    per_task_calls = int(calls_per_second) // tasks
    spread = keys.select("phone_key").repartition(tasks)
    run = _fetch_partition(provider, per_task_calls, max_attempts, backoff_seconds)
    return spread.mapInPandas(run, FETCHED_SCHEMA)


def append_replies(spark: SparkSession, fetched: DataFrame, stored: DataFrame, path: str) -> DataFrame:
    """Write fetched replies to ``path`` with new reply ids above the stored ones; return the written rows."""
    top = stored.select(F.max("reply_id")).first()[0] or 0
    numbered = fetched.select((F.lit(top + 1) + F.monotonically_increasing_id()).alias("reply_id"),
                              "phone", "http_status", "body", "fetched_at")
    numbered.write.mode("append").parquet(path)
    return spark.read.parquet(path)
