"""Document quality from pairwise preferences (Bradley-Terry model).

Every pair of a good and a poor document is one comparison that the good one
wins. The model gives each document a score, linear in features of its text,
and fits the weights by logistic loss on the feature differences of all pairs.
A cut through the scores then separates the documents to keep.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineproof.llm.frames import annotate, store
from lineproof.llm.labelled import held_out, known_labels
from lineproof.llm.words import SPACE_SEPARATED, TEXT_BITS, split_words, text_keys

PENALTY = 1e-3
NEWTON_STEPS = 15
FARTHEST = 6  # standard deviations from the mean beyond which a feature counts no more
STEPS, CUTS = 512, 1 << 16  # of strength: told apart when documents are compared, and when the cut is placed
SUMMING_TASKS = 64  # each returns some hundred kilobytes

_SINGLE = " \n.,!?;:'\"|#$%&*@/\\-_=+<>()[]{}~^`"  # characters counted one by one; others by kind
_DIGIT, _UPPER, _LOWER, _BEYOND, _OTHER = range(len(_SINGLE), len(_SINGLE) + 5)
_KINDS = _OTHER + 1
_KIND = np.full(256, _OTHER)
_KIND[48:58], _KIND[65:91], _KIND[97:123], _KIND[128:] = _DIGIT, _UPPER, _LOWER, _BEYOND
_KIND[list(_SINGLE.encode())] = range(len(_SINGLE))


def text_features(texts: pa.Array) -> np.ndarray:
    """One row for each text: shares of characters, closing marks, repetition, word length and length."""
    words, n = split_words(texts, SPACE_SEPARATED, lower=False), len(texts)
    length = np.diff(words.text_start)
    text_of_byte = np.repeat(np.arange(n), length)
    kinds = np.bincount(text_of_byte * _KINDS + _KIND[words.data], minlength=n * _KINDS).reshape(n, _KINDS)
    text, count = words.text_of_word, np.maximum(words.per_text, 1)
    marked = np.bincount(text, _KIND[words.data[words.end - 1]] < len(_SINGLE), minlength=n) / count
    distinct = np.unique(text_keys(text, words.hash)) >> (np.uint64(64) - TEXT_BITS)
    different = np.bincount(distinct.astype(np.int64), minlength=n) / count
    mean_length = np.bincount(text, words.end - words.start, minlength=n) / count
    return np.column_stack([np.sqrt(kinds / np.maximum(length, 1)[:, None]), marked, different,
                            different * np.log1p(count), mean_length, np.log1p(count)])


@dataclass
class PairwiseRanking:
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    cut: float = 0.0

    def scaled(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.mean) / self.spread, -FARTHEST, FARTHEST)

    def strength(self, features: np.ndarray) -> np.ndarray:
        return self.scaled(features) @ self.weights

    def score(self, texts: pa.Array) -> np.ndarray:
        """Between 0 and 1; 0.5 at the cutting quantile."""
        return 1 / (1 + np.exp(np.clip(self.cut - self.strength(text_features(texts)), -50, 50)))

    def reach(self) -> float:
        """No strength is farther from 0."""
        return max(FARTHEST * float(np.abs(self.weights).sum()), 1.0)

    def step(self, strength: np.ndarray, steps: int) -> np.ndarray:
        """Which of ``steps`` equal steps between the extremes each strength falls into."""
        return np.clip((strength / self.reach() + 1) / 2 * steps, 0, steps - 1).astype(np.int64)

    def middles(self, steps: int) -> np.ndarray:
        return ((np.arange(steps) + 0.5) / steps * 2 - 1) * self.reach()


def total(rated: DataFrame, summand: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray | None:
    """The sum of ``summand(features, good)`` over all rows of ``rated``; None without rows.

    Each task adds up its own rows and returns one array.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        added = None
        for batch in batches:
            if batch.num_rows:
                features = batch.column("features").flatten().to_numpy().reshape(batch.num_rows, -1)
                part = summand(features, (batch.column("label").to_numpy() == 1).astype(np.int64)).astype(float)
                added = part if added is None else added + part
        if added is not None:
            yield pa.RecordBatch.from_arrays([pa.array([added.tobytes()], pa.binary())], ["added"])

    parts = [np.frombuffer(r.added) for r in rated.coalesce(SUMMING_TASKS).mapInArrow(run, "added binary").collect()]
    return np.sum(parts, axis=0) if parts else None


def fit_ranking(rated: DataFrame) -> PairwiseRanking:
    """Fit the weights on all pairs of a good and a poor document of ``rated`` (features, label) and cut with the fewest errors.

    How a document fares against all of the other kind depends only on its
    strength and on how theirs are spread. So each step of Newton's method
    sums the documents up by strength, and no pair is ever formed. With
    documents of one kind only there is nothing to compare: every document
    then scores 0.5.
    """
    moments = total(rated, lambda x, good: np.concatenate([[len(x), good.sum()], x.sum(0), (x * x).sum(0)]))
    if moments is None:
        width = text_features(pa.array([""])).shape[1]
        return PairwiseRanking(np.zeros(width), np.ones(width), np.zeros(width))
    (rows, good_rows), (mean, square) = moments[:2], moments[2:].reshape(2, -1) / moments[0]
    width, pairs = len(mean), good_rows * (rows - good_rows)
    ranking = PairwiseRanking(mean, np.sqrt(np.maximum(square - mean ** 2, 0)) + 1e-6, np.zeros(width))
    if not pairs:
        return ranking

    for _ in range(NEWTON_STEPS):
        def by_strength(x: np.ndarray, good: np.ndarray) -> np.ndarray:
            x = ranking.scaled(x)
            place, sums = good * STEPS + ranking.step(x @ ranking.weights, STEPS), np.zeros((2 * STEPS, width + 1))
            np.add.at(sums, place, np.column_stack([np.ones(len(x)), x]))
            return sums.ravel()

        poor, better = total(rated, by_strength).reshape(2, STEPS, width + 1)
        middle = ranking.middles(STEPS)
        lost = 1 / (1 + np.exp(np.clip(middle[:, None] - middle, -50, 50)))  # by the good one in the row to the poor one in the column
        open_ = lost * (1 - lost)
        slope = (better[:, 0] @ lost @ poor[:, 1:] - (lost @ poor[:, 0]) @ better[:, 1:]) / pairs + PENALTY * ranking.weights
        weight = np.concatenate([better[:, 0] @ open_, open_ @ poor[:, 0]])

        def bends(x: np.ndarray, good: np.ndarray) -> np.ndarray:
            x = ranking.scaled(x)
            return (x.T @ (x * weight[good * STEPS + ranking.step(x @ ranking.weights, STEPS)][:, None])).ravel()

        crossed = better[:, 1:].T @ open_ @ poor[:, 1:]
        bend = (total(rated, bends).reshape(width, width) - crossed - crossed.T) / pairs + PENALTY * np.eye(width)
        change = np.linalg.solve(bend, slope)
        ranking.weights = ranking.weights - change
        if np.abs(change).max() < 0.01 * np.abs(ranking.weights).max():
            break

    poor, better = total(rated, lambda x, good: np.bincount(
        good * CUTS + ranking.step(ranking.strength(x), CUTS), minlength=2 * CUTS)).reshape(2, CUTS)
    errors = np.cumsum(better - poor)  # of a cut after each step, up to a constant
    first = int(np.argmin(errors))
    last = first + int(np.argmax(np.append(errors[first:] != errors[first], True)))  # steps without documents change nothing
    ranking.cut = float(ranking.middles(CUTS)[[first, min(last, CUTS - 1)]].mean())
    return ranking


def score_quality(docs: DataFrame, labels: DataFrame, folds: int = 3, fold: int = 1, carry: list[str] | None = None) -> DataFrame:
    """Score every whole text for quality, learning from all ``labels`` (doc_id, quality) outside the held-out fold.

    Returns ``row`` (the ``carry`` columns, all by default) and score, from 0
    to 1; documents at 0.5 and above are worth keeping. Null and empty texts
    are scored by their features like any other; equal texts score alike;
    without labels of both kinds every document scores 0.5.
    """
    def features(texts: pa.Array) -> list[pa.Array]:
        rows = text_features(texts)
        return [pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())]

    training = docs.where(F.col("text").isNotNull() & ~held_out(F.col("doc_id"), folds, fold))
    rated = (annotate(training, features, "features array<double>", carry=["doc_id"]).select("row.doc_id", "features")
             .join(known_labels(labels, "quality", folds, fold), "doc_id").select("features", "label"))
    ranking = docs.sparkSession.sparkContext.broadcast(fit_ranking(store(rated, "quality-features")))
    return annotate(docs, lambda texts: [pa.array(ranking.value.score(texts))], "score double", carry)
