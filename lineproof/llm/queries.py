"""One function for each corpus job, over a folder of Parquet tables.

Each takes (spark, folder) and returns one row for each document.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineproof.llm import (contamination, exact_copies, language_model, near_copies, passages, quality, sentence_pieces, sharding,
                           token_alignment, token_files, toxicity, vector_search)
from lineproof.llm.frames import store
from lineproof.llm.labelled import held_out
from lineproof.session import new_work_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "documents")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _predicted(scored: DataFrame, folds: int, fold: int) -> DataFrame:
    doc_id = F.col("row.doc_id")
    return scored.select(doc_id, held_out(doc_id, folds, fold).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; every fifth id is held out from learning."""
    scored = toxicity.score_toxicity(documents(spark, folder), table(spark, folder, "labels"), folds=5, fold=0, carry=["doc_id"])
    return _predicted(scored, 5, 0)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in benchmark passages, and the items they come from."""
    found = contamination.find_benchmark_passages(documents(spark, folder), table(spark, folder, "benchmark"), carry=["doc_id"])
    n_hit = F.size("hit_words").cast("long")
    return found.select("row.doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def sentence_piece_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of the ids and of the decoded text of every document."""
    encoded = sentence_pieces.encode_documents(documents(spark, folder), _tokenizer("piece_bpe_32k.model"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 20 words or more that occur earlier in the corpus."""
    cleaned = passages.remove_repeated_passages(documents(spark, folder), size=20)
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def byte_balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen contiguous shards of near-equal bytes."""
    placed = sharding.balanced_shards(documents(spark, folder), shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of word pairs are at least 80 percent alike."""
    grouped = near_copies.group_near_copies(documents(spark, folder), near_copies.Matching(shingle_words=2, percent=80))
    return grouped.select("doc_id", "n_shingles", "component_id",
                          F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one that stays of its group of equal texts."""
    return exact_copies.mark_exact_copies(documents(spark, folder)).drop("rows")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; every third id is held out from learning."""
    scored = quality.score_quality(documents(spark, folder), table(spark, folder, "labels"), folds=3, fold=1, carry=["doc_id"])
    return _predicted(scored, 3, 1)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Likelihood of every document under word counts and an attention model; every tenth id is held out from learning."""
    out = held_out(F.col("doc_id"), 10, 0)
    scored = language_model.score_documents(documents(spark, folder), ~out, _tokenizer("piece_bpe_32k.model"))
    return scored.select("doc_id", out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to ORC files in id order, and describe each from the files read back."""
    path = new_work_dir(spark, "token-files")
    token_files.write_token_files(documents(spark, folder), path, _tokenizer("word_bpe_49k.json"))
    return token_files.token_positions(token_files.read_token_files(spark, path))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary correspond in every document, and how common its links are."""
    found = token_alignment.align_tokenizers(documents(spark, folder), _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))
    scores = token_alignment.score_documents(found.postings, token_alignment.pair_counts(found.postings))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")  # before the join, which then moves no texts
    return (found.documents.withColumn("groups_sha256", digest).drop("groups").join(scores, ["span", "place"], "left")
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).cast("bigint").alias("n_best"),
                    F.coalesce("count_sum", F.lit(0)).cast("bigint").alias("count_sum"), "groups_sha256"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 embeddings most like every twentieth one, by the inner product of components in steps of 1/64."""
    embeddings = table(spark, folder, "embeddings")
    vectors = store(vector_search.whole_vectors(embeddings, F.col("embedding"), 64).select("vec_id", "vector"), "vectors")
    queries = vectors.where("vec_id % 20 = 0").withColumnRenamed("vec_id", "query_id")
    return vector_search.best_matches(queries, vectors, k=20)
