"""Labelled training documents of the document classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineproof.llm.frames import id_remainder

SAMPLE_ROWS = 12_000  # labelled documents a classifier learns from, at most


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """True for documents that a model must not learn from."""
    return id_remainder(doc_id, folds) == fold


def known_labels(labels: DataFrame, label: str, folds: int, fold: int) -> DataFrame:
    """doc_id and label (0 or 1) of every labelled document outside the held-out fold.

    Ids with a null or with conflicting labels are left out.
    """
    return (labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1) & ~held_out(F.col("doc_id"), folds, fold))
            .groupBy("doc_id").agg(F.min(label).alias("label"), F.max(label).alias("other"))
            .where("label = other").select("doc_id", "label"))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, folds: int, fold: int,
                    rows: int = SAMPLE_ROWS) -> DataFrame:
    """text and label (0 or 1) of at most ``rows`` labelled documents outside the held-out fold.

    The choice follows a hash of the id, so it is the same in every run and
    even over the table. Documents without text are left out.
    """
    usable = known_labels(labels, label, folds, fold).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(usable), "doc_id").select("text", "label")
