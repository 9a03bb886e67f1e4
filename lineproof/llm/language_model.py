"""Likelihood of every document under a corpus-wide word model and a causal attention model.

Word counts over all training documents give the base score. Frequent words
are looked up in a bounded table that every task holds; all others are joined
with the counts by word, so the vocabulary may grow with the corpus. The
attention model learns from all training documents, in parallel: in each round
every task continues from the same parameters on its own partition, a few
megabytes of text at a time, and the results are averaged by further tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineproof.llm import attention
from lineproof.llm.frames import annotate, most_frequent, store
from lineproof.llm.word_pieces import WordPieces, per_text
from lineproof.llm.words import SPACE_SEPARATED, HashSet, pieces, split_words

FREQUENT_WORDS = 200_000  # counts that every task holds; the rest is joined
ROUNDS = 4  # parts of the training documents after which the tasks' attention models are averaged
SECTION = 16_384  # numbers of a model that are averaged together
ADDED = 0.1  # to every word count
MERGE_ROWS = 3_000_000
SCORES = "n_words bigint, known bigint, log_sum double, rare array<bigint>, score double"


@lru_cache(maxsize=2)
def _subwords(model_path: str) -> WordPieces:
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    return WordPieces(lambda words: model.encode([w.decode() for w in words], num_threads=1))


def subword_ids(texts: list[str], model_path: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the texts' lower-cased words and where each text's begin; white space itself has none."""
    words, before = [], [0]
    for text in texts:
        words += text.encode().lower().split()
        before.append(len(words))
    table = _subwords(model_path)
    ids, counts = table.pieces(table.entries(words))
    return ids.astype(np.int64) + attention.SPECIAL, per_text(counts, np.array(before))


def count_words(docs: DataFrame) -> DataFrame:
    """word (its hash) and n over all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def merged() -> pa.RecordBatch:
            words, n = (np.concatenate(x) for x in zip(*held))
            order = np.argsort(words)
            words, n = words[order], n[order]
            first = np.flatnonzero(np.append(True, words[1:] != words[:-1])[:len(words)])
            n = np.add.reduceat(n, first) if len(first) else n
            return pa.RecordBatch.from_arrays([pa.array(words[first].view(np.int64)), pa.array(n)], ["word", "n"])

        for batch in pieces(batches):
            held.append(np.unique(split_words(batch.column(0), SPACE_SEPARATED, lower=True).hash, return_counts=True))
            size += len(held[-1][0])
            if size > MERGE_ROWS:
                yield merged()
                held, size = [], 0
        if held:
            yield merged()

    return docs.select("text").mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def count_subwords(training: DataFrame, model_path: str) -> np.ndarray:
    """How often each id occurs in all texts, ends included."""
    known = sentencepiece.SentencePieceProcessor(model_file=model_path).get_piece_size() + attention.SPECIAL

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(known, np.int64)
        for batch in pieces(batches):
            counts += np.bincount(subword_ids(batch.column(0).to_pylist(), model_path)[0], minlength=known)
            counts[attention.END] += len(batch)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["id", "n"])

    counts = np.zeros(known)
    found = training.select("text").mapInArrow(count, "id bigint, n bigint")
    for row in found.groupBy("id").agg(F.sum("n").alias("n")).collect():  # one row for each id of the tokenizer
        counts[row.id] = row.n
    return counts


def _joined(tables: list[dict[str, np.ndarray]]) -> np.ndarray:
    return np.concatenate([value.ravel() for table in tables for value in table.values()])


def _parted(numbers: np.ndarray, like: dict[str, np.ndarray]) -> list[dict[str, np.ndarray]]:
    """The tables that ``_joined`` put together, each with the names and shapes of ``like``."""
    tables, at = [], 0
    while at < len(numbers):
        tables.append({})
        for name, value in like.items():
            tables[-1][name] = numbers[at:at + value.size].reshape(value.shape)
            at += value.size
    return tables


def train_attention(training: DataFrame, model_path: str, rounds: int = ROUNDS) -> tuple[dict, np.ndarray]:
    """Parameters and id codes of the attention model, learnt from every row of ``training`` (text_hash, text).

    Each round takes the texts of another range of hashes. A number is averaged over the
    tasks that changed it, so what only few of them met is not diluted by the others.
    """
    counts = count_subwords(training, model_path)
    code, parameters = attention.code_ids(counts), attention.new_parameters(counts)
    state = _joined([parameters, attention.new_squares(parameters)])
    schema = "section int, windows bigint, numbers binary"
    for turn in range(rounds):
        start = training.sparkSession.sparkContext.broadcast(state)

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            learner, learnt = attention.Learner(*_parted(start.value, parameters), code, seed=turn), 0
            for batch in pieces(batches):
                inputs, targets, _ = attention.windows(*subword_ids(batch.column(0).to_pylist(), model_path))
                learner.learn(inputs, targets)
                learnt += len(inputs)
            if learnt:
                numbers = _joined([learner.parameters, learner.squares])
                sections = [numbers[at:at + SECTION].tobytes() for at in range(0, len(numbers), SECTION)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(len(sections)), pa.int32()), pa.array([learnt] * len(sections)), pa.array(sections, pa.binary())],
                    ["section", "windows", "numbers"])

        def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = {}
            for batch in batches:
                for section, windows, numbers in zip(*(column.to_pylist() for column in batch.columns)):
                    change = np.frombuffer(numbers, np.float32) - start.value[section * SECTION:(section + 1) * SECTION]
                    total, weight = sums.setdefault(section, np.zeros((2, len(change))))
                    total += windows * change
                    weight += windows * (change != 0)
            for section, (total, weight) in sums.items():
                change = (total / np.maximum(weight, 1)).astype(np.float32)
                yield pa.RecordBatch.from_arrays([pa.array([section], pa.int32()), pa.array([int(weight.max())]),
                                                  pa.array([change.tobytes()], pa.binary())], ["section", "windows", "numbers"])

        part = training.where(F.pmod("text_hash", F.lit(rounds)) == turn).select("text")
        learnt = part.mapInArrow(learn, schema).repartition("section").mapInArrow(average, schema)
        state = state.copy()
        for row in learnt.collect():  # the sections of one model
            state[row.section * SECTION:(row.section + 1) * SECTION] += np.frombuffer(row.numbers, np.float32)
    return _parted(state, parameters)[0], code


@dataclass
class Scorer:
    """What a task needs to score texts: frequent words' counts and the attention model."""

    words: HashSet
    log_share: np.ndarray
    seen: np.ndarray
    parameters: dict
    code: np.ndarray
    model_path: str

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        words, n = split_words(texts, SPACE_SEPARATED, lower=True), len(texts)
        distinct, where = np.unique(words.hash, return_inverse=True)
        at, index = self.words.find(distinct)
        log_share, seen, rare = np.zeros(len(distinct)), np.zeros(len(distinct)), np.ones(len(distinct), dtype=bool)
        log_share[at], seen[at], rare[at] = self.log_share[index], self.seen[index], False
        text = words.text_of_word
        rare = rare[where]
        offsets = np.append(0, np.cumsum(np.bincount(text[rare], minlength=n))).astype(np.int32)
        return [pa.array(words.per_text), pa.array(np.bincount(text, seen[where], minlength=n).astype(np.int64)),
                pa.array(np.bincount(text, log_share[where], minlength=n)),
                pa.ListArray.from_arrays(offsets, words.hash[rare].view(np.int64)), pa.array(self.attention_score(texts))]

    def attention_score(self, texts: pa.Array) -> np.ndarray:
        """log10 probability of each text's ids and its end."""
        inputs, targets, text = attention.windows(*subword_ids(texts.to_pylist(), self.model_path))
        scores = np.zeros(len(texts))
        for at in range(0, len(inputs), 128):
            part = slice(at, at + 128)
            found = attention.log_probabilities(self.parameters, self.code, inputs[part], targets[part])
            scores += np.bincount(text[part], found.sum(1), minlength=len(texts))
        return scores / math.log(10)


def score_documents(docs: DataFrame, is_training: Column, model_path: str) -> DataFrame:
    """Score every whole text; learn only from documents for which ``is_training`` (over doc_id) holds.

    Returns doc_id, n_tokens (words and one end), n_known (tokens that occur
    in training documents), train_tokens, base_score (log10 likelihood from
    smoothed word counts) and score (log10 probability under the attention
    model). Words are compared in lower case. Null and empty texts are an end
    alone; repeated rows are scored alike; without training documents every
    token is unknown and the attention model is untrained.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", text.alias("text"), F.xxhash64("doc_id", text).alias("text_hash"))
    training = docs.where(is_training)
    counts = store(count_words(training), "word-counts")
    texts = training.count()
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    total, distinct = total + texts, distinct + (texts > 0)
    below = total + ADDED * (distinct + 1)

    frequent, n = most_frequent(counts, "word", FREQUENT_WORDS)
    scorer = docs.sparkSession.sparkContext.broadcast(
        Scorer(HashSet(frequent), np.log10((n + ADDED) / below), n > 0, *train_attention(training, model_path), model_path))
    scored = store(annotate(docs, lambda t: scorer.value(t), SCORES, carry=["doc_id", "text_hash"]).select("row.*", *[
        c.split()[0] for c in SCORES.split(", ")]), "attention-scores")

    rare = (scored.select("text_hash", F.explode("rare").alias("word")).join(counts, "word", "left")
            .groupBy("text_hash").agg(F.count("n").alias("rare_known"),
                                      F.sum(F.log10((F.coalesce("n", F.lit(0)) + ADDED) / below)).alias("rare_log")))
    copies = scored.groupBy("text_hash").agg(F.count(F.lit(1)).alias("copies"))  # each copy has brought its rare words
    rest = store(copies.join(rare, "text_hash"), "rare-words")
    end = math.log10((texts + ADDED) / below)
    none = F.lit(0)
    return scored.join(rest, "text_hash", "left").select(
        "doc_id", (F.col("n_words") + 1).alias("n_tokens"),
        (F.col("known") + F.coalesce((F.col("rare_known") / F.col("copies")).cast("long"), none) + int(texts > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("log_sum") + F.coalesce(F.col("rare_log") / F.col("copies"), none) + end).alias("base_score"), "score")
