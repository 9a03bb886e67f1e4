"""Prepare a document corpus for training: filter, deduplicate, decontaminate and encode it.

``STAGES`` names the steps in order. Each takes the session, the documents
that the step before left, and the folder with the other tables. All but the
last return documents with the columns they came with.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineproof.llm.contamination import find_benchmark_passages
from lineproof.llm.exact_copies import mark_exact_copies
from lineproof.llm.frames import keep_rows, store
from lineproof.llm.near_copies import Matching, group_near_copies
from lineproof.llm.quality import score_quality
from lineproof.llm.queries import documents, table
from lineproof.llm.sentence_pieces import encode_documents


def drop_poor_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality ranking puts below its cut."""
    return score_quality(docs, table(spark, folder, "labels")).where("score >= 0.5").select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return keep_rows(docs, mark_exact_copies(docs).where("kept"), "text_sha256", lambda text: F.sha2(text, 256))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose sets of five-word shingles are at least 80 percent alike."""
    grouped = group_near_copies(docs, Matching(shingle_words=5, percent=80))
    return keep_rows(docs, grouped.where("kept"), "text_hash", F.xxhash64)


def drop_contaminated_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = find_benchmark_passages(docs, table(spark, folder, "benchmark"), carry=docs.columns)
    return found.where(F.size("hit_words") == 0).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids, their byte spans and the decoded text of every document."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality filter", drop_poor_documents),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_contaminated_documents),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``, storing what each leaves."""
    docs = documents(spark, folder)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, folder), "corpus-stage")
    return docs
