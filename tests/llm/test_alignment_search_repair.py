"""Token alignment, vector search and conversation repair against brute-force versions."""

from __future__ import annotations

import hashlib
import math
import os
import random
from bisect import bisect_left
from collections import Counter
from functools import lru_cache

import duckdb
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from lineproof.llm import conversations, queries, token_alignment, vector_search
from lineproof.llm.frames import store

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
LETTERS = {**{chr(b): b for b in range(256) if chr(b).isprintable() and b not in (32,)},
           **{chr(256 + i): b for i, b in enumerate([*range(33), *range(127, 161), 173])}}


def _rows(path: str, columns: str) -> list[tuple]:
    return duckdb.sql(f"SELECT {columns} FROM read_parquet('{path}')").fetchall()


def _tokens(text: str | None, a_model, b_model) -> tuple[list, list]:
    """(id, begin, end) of the tokens of both models, or none when they do not spell the text."""
    if not text:
        return [], []
    spelt = []
    for ids, data in ((a := a_model.encode(" " + text, add_special_tokens=False).ids,
                       [bytes(LETTERS[c] for c in a_model.id_to_token(i)) for i in a]),
                      (b := b_model.encode(text),
                       [bytes([int(b_model.id_to_piece(i)[3:5], 16)]) if b_model.is_byte(i)
                        else b_model.id_to_piece(i).replace("▁", " ").encode() for i in b])):
        if b"".join(data) != (" " + text).encode():
            return [], []
        at, tokens = 0, []
        for i, piece in zip(ids, data):
            tokens.append((i, at, at + len(piece)))
            at += len(piece)
        spelt.append(tokens)
    return tuple(spelt)


def _aligned(rows: list[tuple]) -> list[tuple]:
    a_model, b_model = tokenizers.Tokenizer.from_file(BYTES), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    a_model.encode_special_tokens = True
    texts, counts = [], Counter()
    for doc_id, text in rows:
        a, b = _tokens(text, a_model, b_model)
        links, j = [], 0
        for i, begin, end in a:
            while j and b[j][1] > begin:
                j -= 1
            while j < len(b) and b[j][1] < end:
                if b[j][2] > begin:
                    links.append((i, b[j][0]))
                j += 1
            j -= 1
        cuts = sorted({x[2] for x in a} & {x[2] for x in b})
        parts = {cut: ([], []) for cut in cuts}
        for k, side in enumerate((a, b)):
            for i, _, end in side:
                parts[cuts[bisect_left(cuts, end)]][k].append(str(i))
        groups = ";".join("|".join(map(",".join, sides)) for sides in parts.values())
        texts.append((doc_id, len(a), len(b), len(cuts), links, groups))
        counts.update(links)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [(doc_id, a, b, cuts, len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
             hashlib.sha256(groups.encode()).hexdigest() if groups else "") for doc_id, a, b, cuts, links, groups in texts]


def _same_alignment(found, wanted) -> None:
    key = lambda r: tuple((x is not None, x) for x in r)
    found, wanted = sorted(map(tuple, found), key=key), sorted(wanted, key=key)
    assert found == wanted


def test_token_alignment_equals_brute_force(spark, odd):
    _same_alignment(queries.aligned_tokens(spark, odd).collect(), _aligned(_rows(f"{odd}/documents.parquet", "doc_id, text")))


def test_token_alignment_of_odd_texts(spark, scratch):
    texts = ["", None, "one", "one", "a ▁ b", "<|endoftext|> <s>", "  two  spaces ", "\t\n", "日本 héé ☃ 🙂🙂", " " * 60_000 + "x", "ab " * 300]
    rows = [(i % 7 if i else None, t, "x", i) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id bigint, text string, span string, a int").write.parquet(f"{scratch}/documents.parquet")
    _same_alignment(queries.aligned_tokens(spark, scratch).collect(), _aligned([r[:2] for r in rows]))
    spark.createDataFrame([], "doc_id bigint, text string").write.parquet(f"{scratch}/none/documents.parquet")
    assert queries.aligned_tokens(spark, f"{scratch}/none").isEmpty()


def test_pair_counts_split_by_document(spark):
    docs = spark.createDataFrame([(i, "the end " * (i % 9)) for i in range(200)], "doc_id bigint, text string")
    found = token_alignment.align_tokenizers(docs, BYTES, PIECES)
    most = token_alignment.pair_counts(found.postings).orderBy("links", ascending=False).first()
    assert most.links == sum(i % 9 for i in range(200)) and most.documents == sum(i % 9 > 0 for i in range(200)) and most.best


@pytest.mark.parametrize("common", [0, 5, 1000])
def test_documents_are_scored_alike_however_many_pairs_are_common(spark, monkeypatch, common):
    monkeypatch.setattr(token_alignment, "COMMON_PAIRS", common)
    docs = spark.createDataFrame([(i, "the end of unusual words " * (i % 9) + "x" * (i % 4)) for i in range(200)], "doc_id bigint, text string")
    found = token_alignment.align_tokenizers(docs, BYTES, PIECES)
    counts = token_alignment.pair_counts(found.postings)
    scores = token_alignment.score_documents(found.postings, counts)
    total = counts.agg(F.sum(F.col("links") * F.col("links")), F.sum(F.when(F.col("best"), F.col("links")))).first()
    assert tuple(scores.agg(F.sum("count_sum"), F.sum("n_best")).first()) == tuple(total)
    assert scores.count() == found.documents.where("n_links > 0").count()
    plan = scores._jdf.queryExecution().executedPlan().toString()
    assert ("Join" in plan) == (common < 1000)  # with all pairs common, no bitmap is moved


def _nearest(vectors: list[tuple], k: int) -> list[tuple]:
    whole = [(i, [math.floor(64 * x) for x in v]) for i, v in vectors
             if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for q, left in whole:
        if q % 20 == 0:
            scores = sorted((-sum(map(int.__mul__, left, right)), i) for i, right in whole if i != q and len(left) == len(right))
            found += [(q, rank, i, -minus) for rank, (minus, i) in enumerate(scores[:k], 1)]
    return sorted(found)


def test_vector_search_equals_brute_force(spark, odd):
    wanted = _nearest(_rows(f"{odd}/embeddings.parquet", "vec_id, embedding"), 20)
    assert sorted(map(tuple, queries.nearest_embeddings(spark, odd).collect())) == wanted


@pytest.mark.parametrize("scale", [1.0, 1e6])
def test_vector_search_over_many_blocks_with_ties(spark, monkeypatch, scale):
    draw = random.Random(3)
    vectors = [(i, [draw.choice([-1.0, 0.5, 2.0]) * scale for _ in range(3)]) for i in range(400)]
    vectors += [(None, [1.0, 1.0, 1.0]), (901, None), (902, [1.0, None, 1.0]), (903, [1.0, float("nan"), 1.0]),
                (904, [float("inf"), 0.0, 0.0]), (920, [1.0, 2.0]), (921, [3.0, -4.0]), (940, [])]
    for name, size in (("QUERY_BLOCK", 7), ("CANDIDATE_BLOCK", 20), ("TILE", 4), ("FAN_IN", 3)):
        monkeypatch.setattr(vector_search, name, size)
    rows = spark.createDataFrame(vectors, "vec_id bigint, embedding array<double>")
    whole = store(vector_search.whole_vectors(rows, rows.embedding, 64).select("vec_id", "vector"), "vectors")
    found = vector_search.best_matches(whole.where("vec_id % 20 = 0").withColumnRenamed("vec_id", "query_id"), whole, 9)
    assert sorted(map(tuple, found.collect())) == _nearest(vectors, 9)
    assert vector_search.best_matches(whole.where("false").withColumnRenamed("vec_id", "query_id"), whole, 9).isEmpty()


def _repaired(turns: list[tuple]) -> tuple:
    """Counts, cost, edit letters and turns left, from made-up (turn, role, text) rows in order."""
    faults, seen = [], set()
    for _, role, text in turns:
        visible = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not visible else "duplicate" if (role, text) in seen else
                      "truncated" if visible[-1] not in ".!?" else None)
        seen.add((role, text))
    follows = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}

    @lru_cache(maxsize=None)
    def best(at: int, last: str, inserted: int) -> tuple:
        ways = [(0, "", ())] if at == len(turns) and last in ("", "a") else []
        def go(cost, letter, line, *state):
            rest = best(*state)
            if rest:
                ways.append((cost + rest[0], letter + rest[1], line + rest[2]))
        for speaker, role in (("u", "user"), ("a", "assistant")):
            if (last, speaker) in follows and inserted < 3:
                go(5, "I", ((role, ""),), at, speaker, inserted + 1)
        if at < len(turns):
            _, role, text = turns[at]
            go(2, "D", (), at + 1, last, 0)
            if faults[at] not in ("blank", "duplicate"):
                extra = 5 if faults[at] else 0
                for cost, letter, new in ((0, "K", role), (1, "R", "user"), (1, "R", "assistant")):
                    if (last, new[:1]) in follows:
                        go(cost + extra, letter, ((new, text),), at + 1, new[:1], 0)
        return min(ways, default=())

    known = [t for t, _, _ in turns if t is not None]
    initials = [role[:1] for _, role, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, letters, left = best(0, "", 0)
    return (max(known) - min(known) + 1 - len(set(known)) if known else 0, *map(faults.count, ("blank", "duplicate", "truncated")),
            illegal, cost, letters, left)


@pytest.mark.parametrize("batch, block", [(10_000, 1 << 20), (3, 2)])
def test_conversation_repair_equals_brute_force(spark, monkeypatch, batch, block):
    draw = random.Random(8)
    talks = {i: [(draw.choice([None, *range(9)]), draw.choice(["user", "assistant", "assistant", "user", "system", "tool", "", None]),
                  draw.choice(["Yes.", "No!", "So", " ", "", None, "Why? ", "One.\n", "Two.", "Three."])) for _ in range(draw.randint(1, 9))]
             for i in [None, *range(250)]}  # made-up chats with odd turns
    rows = [(i, *turn, "x") for i, turns in talks.items() for turn in turns]
    monkeypatch.setattr(conversations, "BLOCK", block)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        numbered = conversations.number_turns(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, place string"))
        repairs = store(conversations.find_repairs(numbered), "repairs")
        found = {r.conv_id: (*r[1:7], r.letters) for r in repairs.withColumn("letters", conversations.edit_letters(repairs.edits)).drop("edits").collect()}
        left = {i: [] for i in talks}
        for r in conversations.repaired_turns(numbered, repairs).orderBy("place", "part").collect():
            left[r.conv_id].append((r.role, r.text))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    for i, turns in talks.items():
        ordered = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in turns),
                         key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
        wanted = _repaired(ordered)
        assert found[i] == wanted[:7], (i, ordered)
        assert tuple(left[i]) == wanted[7]
    assert conversations.find_repairs(numbered.where("false")).isEmpty()
