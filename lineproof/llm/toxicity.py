"""Toxicity scores from two Kneser-Ney language models, one for each class.

A document's score compares its length-normalised log-likelihood under a
model of toxic text with that under a model of ordinary text. Both models
interpolate word pairs with words and words with the same shared backoff: how
many different words each word follows in either class. An expression whose
use in the two classes does not reliably differ is left to its backoff, where
the models agree, so rare words cannot tip a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineproof.llm.frames import annotate, store
from lineproof.llm.labelled import SAMPLE_ROWS, labelled_sample
from lineproof.llm.words import LETTERS_AND_DIGITS, HashSet, Words, pieces, split_words

DISCOUNT = 0.75
RELIABLE = 5.0  # standard errors by which an expression's share of toxic documents must differ
STEEPNESS = 4.0
COUNTS = "pair boolean, gram bigint, first bigint, last bigint, toxic int, n bigint, texts bigint"


def _words(texts: pa.Array) -> Words:
    return split_words(texts, LETTERS_AND_DIGITS, lower=True)


def _pairs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """For each word the one before it (zero at the beginning of a text) and the hash of both."""
    before = np.concatenate([np.zeros(1, np.uint64), words.hash[:-1]])[:len(words.hash)]
    before[words.first[:-1][words.per_text > 0]] = 0
    return before, (before * np.uint64(0x9FB21C651E98DF25)) ^ words.hash


def count_expressions(sample: DataFrame) -> DataFrame:
    """Occurrences and texts of every word and word pair, by class."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            words = _words(batch.column(0))
            toxic = batch.column(1).to_numpy(zero_copy_only=False)[words.text_of_word]
            before, pair = _pairs(words)
            for is_pair, gram, first in ((False, words.hash, np.zeros_like(words.hash)), (True, pair, before)):
                order = np.lexsort((words.text_of_word, gram, toxic))
                new = np.ones(len(order), dtype=bool)
                new[1:] = (np.diff(gram[order]) != 0) | (np.diff(toxic[order]) != 0)
                new_text = new.copy()
                new_text[1:] |= np.diff(words.text_of_word[order]) != 0
                at = np.flatnonzero(new)
                if not len(at):
                    continue
                one = order[at]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), is_pair)), *(pa.array(x[one].view(np.int64)) for x in (gram, first, words.hash)),
                     pa.array(toxic[one].astype(np.int32)), pa.array(np.diff(np.append(at, len(order)))),
                     pa.array(np.add.reduceat(new_text.astype(np.int64), at))],
                    ["pair", "gram", "first", "last", "toxic", "n", "texts"])

    by_class = [F.sum(F.when(F.col("toxic") == c, F.col(x)).otherwise(0)).alias(f"{x}_{c}") for x in ("n", "texts") for c in (0, 1)]
    return sample.mapInArrow(count, COUNTS).groupBy("pair", "gram", "first", "last").agg(*by_class)


@dataclass
class ClassModels:
    """Log-likelihood ratios (toxic over ordinary) of the expressions that differ reliably, and the cutting point."""

    words: HashSet
    word_ratio: np.ndarray
    pairs: HashSet
    pair_ratio: np.ndarray
    cut: float = 1.0

    def mean_ratio(self, texts: pa.Array) -> np.ndarray:
        """Length-normalised log-likelihood ratio of each text; 0 without words."""
        words = _words(texts)
        ratio = np.zeros(len(words.hash))
        at, index = self.words.find(words.hash)
        ratio[at] = self.word_ratio[index]
        at, index = self.pairs.find(_pairs(words)[1])
        ratio[at] = self.pair_ratio[index]
        total = np.bincount(words.text_of_word, ratio, minlength=len(texts))
        return total / np.maximum(words.per_text, 1)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Between 0 and 1; 0.5 at the cutting point."""
        return 1 / (1 + np.exp(np.clip(STEEPNESS * (1 - self.mean_ratio(texts) / self.cut), -50, 50)))


def fit_class_models(sample: DataFrame) -> ClassModels:
    """Fit both models on a bounded sample with text and label. A sample of one class gives models that agree."""
    counts = store(count_expressions(sample), "toxicity-counts")
    texts = {row.label: row.n for row in sample.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(texts) < 2:
        return ClassModels(HashSet(np.zeros(0)), np.zeros(0), HashSet(np.zeros(0)), np.zeros(0))
    share = texts[1] / (texts[0] + texts[1])
    both = F.col("texts_0") + F.col("texts_1")
    error = F.sqrt(both * share * (1 - share) + 1)
    reliable = F.abs(F.col("texts_1") - both * share) > RELIABLE * error
    pairs, words = counts.where("pair"), counts.where("NOT pair")
    totals = words.agg(*[F.sum(f"n_{c}").alias(f"n_{c}") for c in (0, 1)],
                       *[F.count(F.when(F.col(f"n_{c}") > 0, 1)).alias(f"types_{c}") for c in (0, 1)]).first()
    pair_types = pairs.count()
    follows = pairs.groupBy("last").agg(F.count(F.lit(1)).alias("follows"))
    leads = pairs.groupBy("first").agg(*[F.sum(f"n_{c}").alias(f"first_n_{c}") for c in (0, 1)],
                                       *[F.count(F.when(F.col(f"n_{c}") > 0, 1)).alias(f"first_types_{c}") for c in (0, 1)])
    chosen = pairs.where(reliable).join(leads, "first")
    needed = words.where(reliable).select("last").union(chosen.select("last")).distinct()
    word_rows = words.withColumn("reliable", reliable).join(needed, "last", "left_semi").join(follows, "last").toPandas()
    pair_rows = chosen.toPandas()

    backoff = word_rows["follows"] / pair_types
    for c in (0, 1):
        word_rows[f"p_{c}"] = ((word_rows[f"n_{c}"] - DISCOUNT).clip(lower=0)
                               + DISCOUNT * totals[f"types_{c}"] * backoff) / totals[f"n_{c}"]
    pair_rows = pair_rows.merge(word_rows[["last", "p_0", "p_1"]], on="last")
    for c in (0, 1):
        lower, seen = pair_rows[f"p_{c}"], pair_rows[f"first_n_{c}"]
        higher = ((pair_rows[f"n_{c}"] - DISCOUNT).clip(lower=0) + DISCOUNT * pair_rows[f"first_types_{c}"] * lower)
        pair_rows[f"p_{c}"] = np.where(seen > 0, higher / seen.clip(lower=1), lower)
    tables = []
    for rows in (word_rows[word_rows["reliable"]], pair_rows):
        rows = rows.assign(key=rows["gram"].to_numpy(np.int64).view(np.uint64)).sort_values("key")
        tables += [HashSet(rows["key"].to_numpy()), np.log(rows["p_1"].to_numpy(float) / rows["p_0"].to_numpy(float))]
    models = ClassModels(*tables)

    def ratio(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(models.mean_ratio(texts))]

    rated = annotate(sample, ratio, "ratio double", carry=["label"]).select("row.label", "ratio").toPandas()
    models.cut = best_cut(rated["ratio"].to_numpy(float), rated["label"].to_numpy())
    return models


def best_cut(values: np.ndarray, labels: np.ndarray) -> float:
    """The positive value between two others that sets apart the labels with the fewest errors."""
    order = np.argsort(-values, kind="stable")
    values, labels = values[order], labels[order]
    right = np.cumsum(np.where(labels == 1, 1, -1))
    right[:-1][values[:-1] == values[1:]] = np.iinfo(np.int64).min  # equal values cannot be set apart
    right[values <= 0] = np.iinfo(np.int64).min
    k = int(np.argmax(right))
    after = values[k + 1] if k + 1 < len(values) else 0.0
    return float(max((values[k] + max(after, 0.0)) / 2, 1e-6))


def score_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 5, fold: int = 0, sample_rows: int = SAMPLE_ROWS,
                   carry: list[str] | None = None) -> DataFrame:
    """Score every whole text for toxicity, learning from ``labels`` (doc_id, toxic) outside the held-out fold.

    Returns ``row`` (the ``carry`` columns, all by default) and score, from 0
    to 1; at 0.5 and above a document counts as toxic. Null and empty texts
    and texts of common words alone score near 0; equal texts score alike;
    without labels of both classes every document scores near 0.
    """
    sample = store(labelled_sample(docs, labels, "toxic", folds, fold, sample_rows), "toxicity-sample")
    models = docs.sparkSession.sparkContext.broadcast(fit_class_models(sample))
    return annotate(docs, lambda texts: [pa.array(models.value.score(texts))], "score double", carry)
