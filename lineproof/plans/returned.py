"""Uploaded files handed back with an outcome on every line.

Lines come back in their place, also blank and faulty ones, so an uploader can
lay the returned file beside the one that was sent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineproof.functions.phones import PENDING
from lineproof.operators.results import STATUS_TABLE_MAX_ROWS
from lineproof.plans.verify import Outputs
from lineproof.session import bounded_broadcast
from lineproof.sources.uploads import parse_lines

ADDED_COLUMNS = ("outcome", "line_status", "display_name")


def line_outcomes(lines: DataFrame, jobs: DataFrame, run: Outputs, statuses: DataFrame) -> DataFrame:
    """Every uploaded line but the headers, with what became of it in ``run``.

    ``run`` verified ``uploaded_contacts`` of the same lines. A line that the
    run neither dropped nor staged belongs to a file that was rejected.
    """
    key = ["source_id", "row_no"]
    matched = run.analysis.select(*key, F.col("line_status").alias("matched"))
    outcome = F.when(F.col("line_status") != PENDING, "screened").when(F.col("matched").isNull(), "failed").otherwise("classified")
    staged = (run.staged.select(*key, "line", "line_status").join(matched, key, "left")
              .select("source_id", F.col("row_no").cast("int").alias("line_no"), outcome.alias("outcome"), "line",
                      F.coalesce("matched", "line_status").alias("line_status")))
    names = bounded_broadcast(statuses.select("line_status", "display_name"), STATUS_TABLE_MAX_ROWS)
    _, quarantine = parse_lines(lines, jobs)
    dropped = quarantine.where("line_no > 1").select(
        "source_id", "line_no", F.when(F.col("reason") == "empty_line", "blank").otherwise(F.col("reason")).alias("outcome"))
    known = staged.join(names, "line_status", "left").unionByName(dropped, allowMissingColumns=True)
    return (lines.where("line_no <> 1").join(known, ["source_id", "line_no"], "left")
            .select("source_id", "line_no", "text", F.coalesce("outcome", F.lit("rejected_file")).alias("outcome"),
                    "line", "line_status", "display_name"))


def write_returned_files(lines: DataFrame, outcomes: DataFrame, path: str) -> None:
    """Write one text file per job below ``path``: its header, then its lines in upload order, each with the added columns."""
    field = lambda c: F.coalesce(F.when(F.col(c).cast("string").rlike('[",]'), F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"')))
                                 .otherwise(F.col(c).cast("string")), F.lit(""))
    headers = lines.where("line_no = 1").select("source_id", "line_no", F.concat("text", F.lit("," + ",".join(ADDED_COLUMNS))).alias("value"))
    rows = outcomes.select("source_id", "line_no", F.concat_ws(",", "text", *map(field, ADDED_COLUMNS)).alias("value"))
    (headers.unionByName(rows).repartition("source_id").sortWithinPartitions("source_id", "line_no")
     .select("source_id", "value").write.partitionBy("source_id").text(path))
