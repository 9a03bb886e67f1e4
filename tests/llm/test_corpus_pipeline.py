"""The stages of the corpus pipeline and the digests that the corpus queries return."""

from __future__ import annotations

import hashlib
import os
import zlib

import pytest
import sentencepiece
import tokenizers

import corpus_pipeline as P
from lineproof.llm import exact_copies
from lineproof.llm import queries as L

# Made-up texts; "row", "rows" and "kept" clash with names that the stages use themselves.
SCHEMA = "doc_id bigint, text string, row string, rows int, kept boolean"
WORDS = [f"word{i}" for i in range(80)]
LONG = " ".join(f"long{i}" for i in range(200_000))


def rows_of(texts: dict) -> list:
    return [(doc_id, text, "r", doc_id, None) for doc_id, text in texts.items()]


@pytest.fixture
def folder(spark, scratch):
    spark.createDataFrame([("b1", " ".join(WORDS[20:40])), ("b2", None)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


STAGES = {
    P.drop_exact_copies: ({1: "a b", 2: "a b", 3: None, 4: "", 5: LONG, 6: "A b"}, {2, 4, 5, 6}),
    P.drop_near_copies: ({1: " ".join(WORDS), 2: " ".join([*WORDS[:-1], "end"]), 3: None, 4: "", 5: LONG, 6: LONG + " end",
                          7: " ".join(WORDS[:40])}, {1, 3, 4, 5, 7}),
    P.drop_contaminated_documents: ({1: "so " + " ".join(WORDS[25:36]).upper(), 2: " ".join(WORDS[25:34]), 3: None, 4: "",
                                     5: LONG + " " + " ".join(WORDS[20:40])}, {2, 3, 4}),
}


@pytest.mark.parametrize("stage", STAGES)
def test_stages_keep_the_right_documents_whole(spark, folder, stage):
    texts, kept = STAGES[stage]
    docs = spark.createDataFrame(rows_of(texts), SCHEMA)
    left = stage(spark, docs, folder)
    assert left.schema.names == docs.schema.names
    assert sorted(map(tuple, left.collect())) == [row for row in rows_of(texts) if row[0] in kept]
    assert stage(spark, docs.limit(0), folder).collect() == []


def test_repeated_rows_leave_one(spark, folder):
    docs = spark.createDataFrame(rows_of({1: "one two three four five six"}) * 3, SCHEMA)
    for stage in (P.drop_exact_copies, P.drop_near_copies):
        assert stage(spark, docs, folder).count() == 1


def test_encoding_keeps_every_document(spark, folder):
    texts = {1: "Two words", 2: None, 3: "", 4: LONG}
    for docs, want in ((rows_of(texts), {i: text or "" for i, text in texts.items()}), ([], {})):
        encoded = P.encode(spark, spark.createDataFrame(docs, SCHEMA), folder).collect()
        assert {r.doc_id: r.decoded for r in encoded} == want


def test_quality_stage_drops_poor_documents(spark, small):
    docs = L.documents(spark, small)
    left = P.drop_poor_documents(spark, docs, small)
    assert left.schema.names == docs.schema.names
    labels = {r.doc_id: r.quality for r in L.table(spark, small, "labels").collect() if r.quality is not None}
    kept = {r.doc_id for r in left.select("doc_id").collect()}
    known = [r.doc_id for r in docs.select("doc_id").collect() if r.doc_id in labels]
    assert sum((doc_id in kept) == bool(labels[doc_id]) for doc_id in known) >= 0.9 * len(known)


def test_digests_of_token_ids(spark, odd):
    docs = sorted((r.doc_id, r.text or "") for r in L.documents(spark, odd).select("doc_id", "text").collect())
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    want = [(doc_id, len(ids), sha(",".join(map(str, ids))), sha(pieces.decode(ids))) for doc_id, ids in
            ((doc_id, pieces.encode(text)) for doc_id, text in docs)]
    assert sorted(map(tuple, L.sentence_piece_tokens(spark, odd).collect())) == sorted(want)
    words = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    stored, want = L.stored_token_ids(spark, odd).collect(), []
    for doc_id, text in docs:
        ids = [*words.encode(text, add_special_tokens=False).ids, 1]
        want.append((doc_id, len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))))
    assert sorted((r.doc_id, r.n_tokens, r.ids_crc32) for r in stored) == sorted(want)


def test_many_clashing_chunks(spark, monkeypatch):
    monkeypatch.setattr(exact_copies, "MOST_CLASHES", 1)
    recipes = spark.createDataFrame([(1, [5, 6], [1, 1]), (2, [5, 6], [2, 2]), (3, [5, 6], [1, 1])],
                                    "doc_id bigint, chunks array<bigint>, checks array<bigint>")
    recipe = {r.doc_id: r.recipe for r in exact_copies.verified_recipes(recipes).collect()}
    assert recipe[1] == recipe[3] != recipe[2]
