"""Corpus operators against brute-force versions, on made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from lineproof.llm import attention, components, contamination, exact_copies, language_model, near_copies, passages
from lineproof.llm import quality, sentence_pieces, sharding, token_files, toxicity
from lineproof.llm.components import connected_components
from lineproof.llm.frames import keep_rows
from lineproof.llm.words import LETTERS_AND_DIGITS, SPACE_SEPARATED, split_words

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
WORD_IDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id bigint, text string, score string, row string"  # the last two clash with columns that operators add
SPACED = re.compile("[^\x20\x09-\x0D]+")


def _texts() -> list[tuple]:
    """Made-up documents: near and exact copies, a shared passage, a loop, odd characters, null and empty rows."""
    draw = random.Random(4)
    words = ["".join(draw.choice("abcdefgh") for _ in range(draw.randint(1, 6))) for _ in range(900)]
    text = lambda n: " ".join(draw.choice(words) for _ in range(n))
    base, shared = text(120), text(45)
    rows = [base, base.replace(" a", " Zz", 3), base + " end", text(30) + " " + shared + "\n" + text(9), shared + " " + text(50),
            "again and " * 40, "one", "ONE", "", None, None, "  two parts  ", "héé ☃ 日本 ▁ x", text(6000), base, "\t\n", text(19), shared]
    named = [(i, t, "s", "r") for i, t in enumerate(rows)]
    return named + [named[0], (None, text(25), None, None), (None, None, None, None)]


ROWS = _texts()


def _lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def _same(found, wanted) -> None:
    assert Counter(map(tuple, found)) == Counter(map(tuple, wanted))


def test_words_match_regular_expressions():
    texts = [t for _, t, *_ in ROWS]
    for separators, pattern in ((SPACE_SEPARATED, SPACED), (LETTERS_AND_DIGITS, re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"))):
        words = split_words(pa.array(texts), separators, lower=True)
        found = [bytes(words.data[a:b]).decode() for a, b in zip(words.start, words.end)]
        wanted = [pattern.findall(_lower(t or "")) for t in texts]
        assert found == [w for x in wanted for w in x] and words.per_text.tolist() == list(map(len, wanted))
        assert len(set(words.hash.tolist())) == len(set(found))


def test_shards_are_contiguous_and_even(docs, none):
    rows = sorted(sharding.balanced_shards(docs, 4).collect(), key=lambda r: (r.shard, r.slot))
    _same([(r.doc_id, r.size, r.text_crc32) for r in rows],
          [(i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, *_ in ROWS])
    ids = [-1 if r.doc_id is None else r.doc_id for r in rows]
    assert ids == sorted(ids)
    for shard in {r.shard for r in rows}:
        own = [r for r in rows if r.shard == shard]
        assert [r.slot for r in own] == list(range(len(own)))
        assert abs(sum(r.size for r in own) - sum(r.size for r in rows) / 4) <= max(r.size for r in rows)
    assert sharding.balanced_shards(none).count() == 0


def test_exact_copies(docs, none):
    groups = defaultdict(list)
    for i, t, *_ in ROWS:
        groups[t or ""].append(i)
    largest = {t: max((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    rows = exact_copies.mark_exact_copies(docs)
    found = rows.collect()
    _same([(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found],
          [(i, largest[t or ""], len(groups[t or ""]), hashlib.sha256((t or "").encode()).hexdigest()) for i, t, *_ in ROWS])
    assert sum(r.kept for r in found) == len(groups)
    kept = keep_rows(docs, rows.where("kept"), "text_sha256", lambda text: F.sha2(text, 256))
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_copies.mark_exact_copies(none).count() == 0


def test_long_texts_share_chunks():
    data = np.random.default_rng(1).integers(97, 123, 400_000, dtype=np.uint8)
    cut = lambda x: {bytes(x[a:b]) for e in [exact_copies.chunk_edges(len(x), exact_copies.cut_points(x))] for a, b in zip(e, e[1:])}
    moved = np.concatenate([data[:1000], data[900:]])
    assert len(cut(data)) > 20 and len(cut(data) - cut(moved)) <= 3


@pytest.mark.parametrize("size", [2, 5])
def test_near_copies(docs, none, size):
    sets = []
    for _, t, *_ in ROWS:
        w = SPACED.findall(_lower(t or ""))
        sets.append({tuple(w[k:k + size]) for k in range(len(w) - size + 1)} or ({tuple(w)} if w else set()))
    group = list(range(len(ROWS)))
    for _ in ROWS:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    first = {g: min((ROWS[k][0] for k in range(len(ROWS)) if group[k] == g and ROWS[k][0] is not None), default=None) for g in group}
    found = near_copies.group_near_copies(docs, near_copies.Matching(size, 80)).collect()
    _same([(r.doc_id, r.n_shingles, r.component_id) for r in found],
          [(ROWS[k][0], len(s), first[group[k]] if s else ROWS[k][0]) for k, s in enumerate(sets)])
    assert near_copies.group_near_copies(none).count() == 0


def test_texts_of_one_family_below_the_similarity_are_not_paired(spark):
    draw = np.random.default_rng(5)
    family = [[f"w{k}" for k in range(120)] for _ in range(60)]  # made-up texts, each with words of its own in 12 places
    for i, words in enumerate(family):
        for k in draw.choice(np.arange(3, 120), 12, replace=False):
            words[k] = f"x{i}-{k}"
    family[1] = [*family[0][:-1], "end"]
    rule = near_copies.Matching(1, 80)
    texts = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(family)], "vertex bigint, text string")
    rare = near_copies.rare_shingles(texts, rule)
    rest = rare.selectExpr("vertex", "n_shingles", "parities", "vertex AS component", "0L AS main", "posexplode(rarest) AS (place, bucket)")
    assert [tuple(r) for r in near_copies._all_open_pairs(rest, rule).collect()] == [(0, 1)]


def test_similarity_estimate_is_unbiased():
    draw = np.random.default_rng(2)
    errors = []
    for _ in range(60):
        common, a, b = (draw.integers(1, 2**63, n, dtype=np.uint64) for n in (700, 150, 150))
        both = near_copies.sketches(np.concatenate([common, a, common, b]), np.array([0, 850, 1700]))
        n = np.array([850])
        errors.append(near_copies.estimated_similarity(both[:1], both[1:], n, n)[0] - 0.7)
    assert abs(np.mean(errors)) < 0.03


@pytest.mark.parametrize("held", [20, 2_000_000])
def test_components_of_a_chain_and_a_star(spark, monkeypatch, held):
    monkeypatch.setattr(components, "TASK_LINKS", held)
    links = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7)]
    found = {r.vertex: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100)}


@pytest.mark.parametrize("hot", [10_000, 1])
def test_repeated_passages(docs, none, hot, monkeypatch):
    monkeypatch.setattr(passages, "HOT_ANCHOR", hot)
    starts, wanted = {}, []
    split = [(-1 if i is None else i, SPACED.findall(t or "")) for i, t, *_ in ROWS]
    for i, w in split:
        for k in range(len(w) - 19):
            key = tuple(w[k:k + 20])
            starts[key] = min(starts.get(key, (i, k)), (i, k))
    for (i, w), row in zip(split, ROWS):
        gone = {j for k in range(len(w) - 19) if starts[tuple(w[k:k + 20])] < (i, k) for j in range(k, k + 20)}
        wanted.append((row[0], len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    assert sum(w[2] for w in wanted) > 200
    _same(passages.remove_repeated_passages(docs).collect(), wanted)
    assert passages.remove_repeated_passages(none).count() == 0


@pytest.mark.parametrize("block", [16_000_000, 200])
def test_benchmark_passages(spark, docs, none, block, monkeypatch):
    monkeypatch.setattr(contamination, "BLOCK_BYTES", block)
    pattern = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    items = [(7, " ".join(ROWS[17][1].split()[3:20]).upper()), (12, "one"), (12, "one"), (3, ""), (None, None), (5, "not there at all")]
    windows = defaultdict(set)
    for i, t in items:
        w = pattern.findall(_lower(t or ""))
        for k in range(max(len(w) - 9, 1) if w else 0):
            windows[tuple(w[k:k + 10])].add(str(i))
    wanted = []
    for i, t, *_ in ROWS:
        w, hit, found = pattern.findall(_lower(t or "")), set(), set()
        for window, ids in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k:k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    found |= ids
        wanted.append((i, len(w), tuple(sorted(hit)), tuple(sorted(found))))
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = contamination.find_benchmark_passages(docs, benchmark).select("row.doc_id", "n_words", "hit_words", "item_ids").collect()
    _same([(a, b, tuple(c), tuple(d)) for a, b, c, d in found], wanted)
    assert contamination.find_benchmark_passages(docs, benchmark.limit(0)).where("size(hit_words) > 0").count() == 0
    assert contamination.find_benchmark_passages(none, benchmark).count() == 0


def test_sentence_pieces_equal_the_library(docs, none):
    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    texts = {(i, t or "") for i, t, *_ in ROWS}
    found = sentence_pieces.encode_documents(docs, PIECES).collect()
    _same([(r.doc_id, tuple(r.ids), r.decoded) for r in found],
          [(i, tuple(model.encode(t or "")), model.decode(model.encode(t or ""))) for i, t, *_ in ROWS])
    for r in found:  # the spans put the source together again
        assert any(b"".join(t.encode()[a:b] for a, b in zip(r.span_start, r.span_end)) == t.encode() for i, t in texts if i == r.doc_id)
    assert sentence_pieces.encode_documents(none, PIECES).count() == 0


def test_character_map_equals_the_library():
    library = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc", escape_whitespaces=False, add_dummy_prefix=False,
                                                    remove_extra_whitespaces=False)
    spec = sentence_pieces.model_pb2.ModelProto()
    spec.ParseFromString(library.serialized_model_proto())
    characters = sentence_pieces.CharacterMap(spec.normalizer_spec.precompiled_charsmap)
    for text in ("ＡＢＣ①㌔ ﬁ é １２", "한국어 ㈱", "plain", ""):
        normal, origin = characters.normalise(text)
        assert normal == library.normalize(text) and len(origin) == len(normal.encode()) + 1


def test_token_files(spark, docs, none, scratch):
    model = tokenizers.Tokenizer.from_file(WORD_IDS)
    token_files.write_token_files(docs, f"{scratch}/ids", WORD_IDS)
    stored = token_files.read_token_files(spark, f"{scratch}/ids")
    _same([(r.doc_id, tuple(r.ids)) for r in stored.collect()],
          [(i, (*model.encode(t or "", add_special_tokens=False).ids, 1)) for i, t, *_ in ROWS])
    rows = sorted(token_files.token_positions(stored).collect(), key=lambda r: r.start)
    assert [r.start for r in rows] == np.cumsum([0, *[r.n_tokens for r in rows]])[:-1].tolist()
    ids = [-1 if r.doc_id is None else r.doc_id for r in rows]
    assert ids == sorted(ids)
    token_files.write_token_files(none, f"{scratch}/none", WORD_IDS)
    assert token_files.token_positions(token_files.read_token_files(spark, f"{scratch}/none")).count() == 0


def _labelled(spark, mark):
    """Made-up training texts: every third is changed by ``mark`` and labelled so."""
    draw = random.Random(8)
    rows = []
    for i in range(600):
        words = ["".join(draw.choice("abcde") for _ in range(draw.randint(1, 4))) for _ in range(draw.randint(20, 80))]
        rows.append((i, mark(words, draw) if i % 3 == 0 else " ".join(words), int(i % 3 == 0)))
    return spark.createDataFrame(rows, "doc_id bigint, text string, label int")


def test_toxicity_on_held_out_texts(spark, docs):
    table = _labelled(spark, lambda w, draw: " ".join(w + [draw.choice(["nasty", "vile"])] * 3))
    scored = toxicity.score_toxicity(table, table.select("doc_id", F.col("label").alias("toxic")))
    out = scored.where(F.crc32(F.col("row.doc_id").cast("string")) % 5 == 0).select("row.label", "score").collect()
    assert np.mean([(r.score >= 0.5) == r.label for r in out]) > 0.95
    unlabelled = toxicity.score_toxicity(docs, table.select("doc_id", F.lit(None).cast("int").alias("toxic"))).collect()
    assert len(unlabelled) == len(ROWS) and all(0 <= r.score < 0.5 for r in unlabelled)


def test_quality_on_held_out_texts(spark, docs):
    table = _labelled(spark, lambda w, _: " ".join(x + "$$" for x in w)).withColumn("quality", 1 - F.col("label"))
    scored = quality.score_quality(table, table.select("doc_id", "quality"))
    out = scored.where(F.crc32(F.col("row.doc_id").cast("string")) % 3 == 1).select("row.quality", "score").collect()
    assert np.mean([(r.score >= 0.5) == r.quality for r in out]) > 0.95
    assert quality.score_quality(docs, table.select("doc_id", "quality").limit(0)).where("score = 0.5").count() == len(ROWS)


def test_attention_gradients_and_windows():
    counts = np.arange(50, 0, -1)
    code, start = attention.code_ids(counts), attention.new_parameters(counts)
    ids = np.random.default_rng(0).integers(attention.SPECIAL, 50, 90)
    inputs, targets, text = attention.windows(ids, np.array([0, 60, 60, 90]))
    assert [int((targets[text == k] != attention.PAD).sum()) for k in range(3)] == [61, 1, 31]  # each id and the end, once
    p = {name: value.astype(float) for name, value in start.items()}
    slopes = attention.gradients(p, code, inputs, targets)
    loss = lambda: -attention.log_probabilities(p, code, inputs, targets).sum() / (targets != attention.PAD).sum()
    for name, slope in slopes.items():
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        value, sides = p[name][at], []
        for step in (1e-4, -1e-4):
            p[name][at] = value + step
            sides.append(loss())
        p[name][at] = value
        assert (sides[0] - sides[1]) / 2e-4 == pytest.approx(slope[at], rel=0.05, abs=1e-5)


def test_language_model_scores(docs, none):
    training = F.coalesce(F.col("doc_id"), F.lit(1)) % 2 == 1
    words = [(i, SPACED.findall(_lower(t or "")) + ["\0end"]) for i, t, *_ in ROWS]
    counts = Counter(w for i, ws in words if i is None or i % 2 for w in ws)
    n, known = sum(counts.values()), len(counts)
    base = lambda ws: round(sum(np.log10((counts[w] + 0.1) / (n + 0.1 * (known + 1))) for w in ws), 6)
    found = language_model.score_documents(docs, training, PIECES).collect()
    _same([(r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found],
          [(i, len(ws), sum(counts[w] > 0 for w in ws), n, base(ws)) for i, ws in words])
    assert all(r.score < 0 for r in found)
    assert language_model.score_documents(none, training, PIECES).count() == 0


def test_attention_model_learns_from_every_training_document(spark):
    # Made-up texts; those with the highest hashes are once learnt from and once left out.
    table = spark.createDataFrame([(i, f"item {i} of a short list") for i in range(900)], "doc_id bigint, text string")
    last = [r.doc_id for r in table.orderBy(F.xxhash64("doc_id", "text").desc()).limit(100).collect()]
    chosen = F.col("doc_id").isin(last)
    score = lambda training: language_model.score_documents(table, training, PIECES).where(chosen).agg(F.sum("score")).first()[0]
    assert score(F.lit(True)) > score(~chosen)


def test_ranking_compares_every_good_document_with_every_poor_one(spark):
    draw = np.random.default_rng(4)
    good = np.arange(90) % 3 == 0
    features = draw.normal(size=(90, 3)) + good[:, None] * [1.0, 0.5, 0.0]
    rated = spark.createDataFrame([(f.tolist(), int(g)) for f, g in zip(features, good)], "features array<double>, label int")
    ranking = quality.fit_ranking(rated)
    scaled = ranking.scaled(features)
    pairs = (scaled[good][:, None] - scaled[~good]).reshape(-1, 3)
    weights = np.zeros(3)
    for _ in range(20):
        won = 1 / (1 + np.exp(-pairs @ weights))
        bend = (pairs * (won * (1 - won))[:, None]).T @ pairs / len(pairs) + quality.PENALTY * np.eye(3)
        weights -= np.linalg.solve(bend, pairs.T @ (won - 1) / len(pairs) + quality.PENALTY * weights)
    assert np.allclose(ranking.weights, weights, atol=0.01)
    strength = ranking.strength(features)
    errors = [((strength >= cut) != good).sum() for cut in np.sort(strength)]
    assert ((strength >= ranking.cut) != good).sum() == min(errors)
