"""Near-duplicate documents from HyperMinHash sketches, confirmed on the full shingle sets.

A sketch has one register for each of several salted hash functions: the
number of leading zeros of the smallest hash and the bits that follow, 16 bits
in all. Bands of equal registers propose candidates; the share of equal
registers, corrected for registers that agree by chance, estimates their
similarity; pairs that may reach the threshold are compared on their texts.

Documents are linked into groups, so not every pair needs a look. Every bucket
of a band names a hub, and each document is compared only with the hubs that
most of its buckets name. That joins large groups in a few rounds. Documents that it
leaves in a bucket with other groups are joined exactly: two sets this similar
must share one of their rarest shingles, so only those that do are compared,
and of those only the pairs whose parities leave room for the similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lineproof.llm.components import connected_components
from lineproof.llm.frames import annotate, most_frequent, store
from lineproof.llm.words import SPACE_SEPARATED, TEXT_BITS, HashSet, Words, mix, pieces, runs, split_words, text_keys

REGISTERS, BAND = 64, 4
MANTISSA_BITS = 10
NEAREST = 2  # hubs that a document is compared with, in each round
WORTHWHILE = 0.2  # share of compared pairs that must be linked for another round
PARITY_WORDS = 16  # of 64 bits each, in the parities of a set
FREQUENT_SHINGLES = 200_000  # whose counts order the shingles in the exact step; all others count as rare
SKETCH = "n_shingles bigint, vertex bigint, registers binary, bands array<bigint>"

_SALTS = np.random.default_rng(77).integers(1, 2**63, (2, REGISTERS), dtype=np.uint64) | np.uint64(1)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, text by text, and where each text's begin.

    A text with fewer words, but not none, has its whole word sequence as one shingle.
    """
    words = split_words(texts, SPACE_SEPARATED, lower=True)
    at, shingles = runs(words.hash, words.first, size)
    text = np.searchsorted(words.first, at, side="right") - 1
    short = np.flatnonzero((words.per_text > 0) & (words.per_text < size))
    if len(short):
        text = np.concatenate([text, short])
        shingles = np.concatenate([shingles, _whole_sequences(words, short)])
    keys = np.unique(text_keys(text, shingles))
    starts = np.searchsorted(keys, text_keys(np.arange(len(texts)), np.zeros(1, np.uint64)))
    return keys << TEXT_BITS, np.append(starts, len(keys))


def _whole_sequences(words: Words, texts: np.ndarray) -> np.ndarray:
    """One hash for all words of each of the given texts, which have few."""
    total = np.full(len(texts), 0x51ED270B, np.uint64)
    for i in range(int(words.per_text[texts].max())):
        has = words.per_text[texts] > i
        total[has] = mix(total[has] ^ words.hash[words.first[texts[has]] + i])
    return total


def sketches(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The registers of each non-empty set, as one row of 16-bit numbers."""
    begins = starts[:-1][np.diff(starts) > 0]
    rows = np.empty((len(begins), REGISTERS), np.uint16)
    for k in range(REGISTERS if len(begins) else 0):
        least = np.minimum.reduceat((shingles ^ _SALTS[0, k]) * _SALTS[1, k], begins)
        fraction, exponent = np.frexp(least.astype(float))
        mantissa = np.clip((fraction - 0.5) * 2 ** (MANTISSA_BITS + 1), 0, 2**MANTISSA_BITS - 1)
        rows[:, k] = (np.clip(64 - exponent, 0, 63).astype(np.uint16) << MANTISSA_BITS) | mantissa.astype(np.uint16)
    return rows


def parities(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One row of bits for each set: every shingle turns one of them over.

    What two sets have in common turns the same bits over in both, so their
    rows differ in no more bits than there are shingles in only one of them.
    """
    place = shingles >> np.uint64(64 - (PARITY_WORDS * 64).bit_length() + 1)
    rows = np.empty((len(starts) - 1, PARITY_WORDS), np.uint64)
    for k in range(PARITY_WORDS):
        bits = np.where(place >> np.uint64(6) == k, np.uint64(1) << (place & np.uint64(63)), np.uint64(0))
        before = np.concatenate([np.zeros(1, np.uint64), np.bitwise_xor.accumulate(bits)])
        rows[:, k] = before[starts[1:]] ^ before[starts[:-1]]
    return rows


def chance_agreement(n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """How likely a register of two disjoint sets of these sizes agrees.

    The smallest hashes must have equally many leading zeros; their next bits then agree by chance.
    """
    edge = 2.0 ** -np.arange(65)
    def zeros(size: np.ndarray) -> np.ndarray:
        beyond = (1 - edge) ** size[:, None]
        return beyond[:, 1:] - beyond[:, :-1]
    return (zeros(n) * zeros(m)).sum(1) / 2**MANTISSA_BITS


def estimated_similarity(left: np.ndarray, right: np.ndarray, n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Jaccard similarity from two sketches, corrected for registers that agree by chance."""
    chance = chance_agreement(n, m)
    return ((left == right).mean(1) - chance) / (1 - chance)


@dataclass(frozen=True)
class Matching:
    """What counts as a near copy: words in a shingle and the least Jaccard similarity, in percent."""

    shingle_words: int = 5
    percent: int = 80


def sketch_documents(docs: DataFrame, rule: Matching) -> DataFrame:
    """doc_id, text_hash, set size, a 64-bit digest of the set (null when empty), registers and band hashes."""
    def sketch(texts: pa.Array) -> list[pa.Array]:
        shingles, starts = shingle_sets(texts, rule.shingle_words)
        size = np.diff(starts)
        some = np.flatnonzero(size > 0)
        rows = sketches(shingles, starts)
        totals = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles))])
        digest = mix((totals[starts[1:]] - totals[starts[:-1]]) ^ size.astype(np.uint64))
        words = np.ascontiguousarray(rows).view(np.uint64).reshape(len(rows), REGISTERS // BAND)  # four registers in each
        bands = mix(mix(words) + np.arange(REGISTERS // BAND, dtype=np.uint64)).view(np.int64)
        registers = np.full(len(texts), None, object)
        registers[some] = [r.tobytes() for r in rows]
        counts = np.zeros(len(texts), np.int32)
        counts[some] = bands.shape[1]
        return [pa.array(size), pa.array(digest.view(np.int64), mask=size == 0), pa.array(registers, pa.binary()),
                pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)).astype(np.int32), bands.ravel())]

    hashed = docs.select("doc_id", "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"))
    return annotate(hashed, sketch, SKETCH, carry=["doc_id", "text_hash"]).select(
        "row.*", "n_shingles", "vertex", "registers", "bands")


def likely_pairs(pairs: DataFrame, sets: DataFrame, rule: Matching) -> DataFrame:
    """The candidate ``pairs`` (a, b) whose sketches do not rule out a link, with their estimated similarity."""
    share = rule.percent / 100
    least = share - 4 * (share * (1 - share) / REGISTERS) ** 0.5

    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, n, m, left, right = batch.columns
            n, m = n.to_numpy(), m.to_numpy()
            left, right = (np.frombuffer(b"".join(x.to_pylist()), np.uint16).reshape(-1, REGISTERS) for x in (left, right))
            fits = np.minimum(n, m) * 100 >= rule.percent * np.maximum(n, m)
            similarity = estimated_similarity(left, right, n, m)
            fits &= similarity >= least
            yield pa.RecordBatch.from_arrays([a, b, pa.array(similarity)], ["a", "b", "similarity"]).filter(pa.array(fits))

    side = lambda x: sets.select(F.col("vertex").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("registers").alias(f"r_{x}"))
    joined = pairs.join(side("a"), "a").join(side("b"), "b")
    return joined.select("a", "b", "n_a", "n_b", "r_a", "r_b").mapInArrow(estimate, "a bigint, b bigint, similarity double")


def confirmed_links(pairs: DataFrame, texts: DataFrame, rule: Matching) -> DataFrame:
    """The ``pairs`` (a, b) whose full shingle sets reach the similarity; ``texts`` has one text for each vertex."""
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text_a"):
            (left, at), (right, bt) = (shingle_sets(batch.column(k), rule.shingle_words) for k in (2, 3))
            n, m, rows = np.diff(at), np.diff(bt), np.arange(batch.num_rows)
            keys = [text_keys(np.repeat(rows, size), x) for x, size in ((left, n), (right, m))]
            common = np.intersect1d(*keys, assume_unique=True) >> (np.uint64(64) - TEXT_BITS)
            shared = np.bincount(common.astype(np.int64), minlength=batch.num_rows)
            yield batch.select(["a", "b"]).filter(pa.array(100 * shared >= rule.percent * (n + m - shared)))

    side = lambda x: texts.select(F.col("vertex").alias(x), F.col("text").alias(f"text_{x}"))
    joined = pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b")
    return joined.mapInArrow(confirm, "a bigint, b bigint")


def group_near_copies(docs: DataFrame, rule: Matching = Matching()) -> DataFrame:
    """Link documents with similar shingle sets and return the group of each.

    Returns doc_id, text_hash, n_shingles, component_id (the smallest doc_id
    that links lead to), kept (true for one row of each group) and rows (how
    many rows share this id and text). Documents are compared by the words
    of their lower-cased texts. Null and empty texts and texts without words
    have no shingles and stay alone; equal sets form one vertex, so copies
    cost nothing; a null id is never the smallest unless its group has no
    other. A pair at exactly the least similarity is missed with a chance of
    about 2 in 10,000, more similar ones less often.
    """
    sketched = store(sketch_documents(docs, rule), "sketches")
    sets = store(sketched.where("vertex IS NOT NULL").groupBy("vertex", "n_shingles", "registers", "bands")
                 .agg(F.min(F.struct("doc_id", "text_hash")).alias("one")), "shingle-sets")
    buckets = sets.select("vertex", "n_shingles", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    met = buckets.join(shared, "bucket")
    central = store(met.groupBy("vertex").agg(F.sum("n").alias("central")), "central")
    buckets = store(met.select("bucket", "vertex").join(central, "vertex"), "buckets")
    wanted = buckets.select("vertex").distinct().join(sets, "vertex").select("vertex", "one.*")
    texts = store(docs.select(F.col("doc_id").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
                  .join(wanted.hint("shuffle_hash"), F.col("id").eqNullSafe(F.col("doc_id"))
                        & (F.xxhash64("text") == F.col("text_hash"))).select("vertex", "text"), "candidate-texts")
    groups, turn, exact = buckets.select("vertex", F.col("vertex").alias("component")).distinct(), 0, False
    while not exact:
        pairs = _hub_pairs(buckets, groups, turn)
        compared = pairs.count()
        if not compared:
            break
        links = store(confirmed_links(store(likely_pairs(pairs, sets, rule), "likely-pairs"), texts, rule), "near-links")
        exact = links.count() < WORTHWHILE * compared
        if exact:
            groups = store(connected_components(links.union(groups)), "near-groups")
            left = texts.join(_open_buckets(buckets, groups).select("vertex").distinct(), "vertex")
            rare = store(rare_shingles(left, rule), "rare-shingles")
            members = rare.select("vertex", F.posexplode("rarest").alias("place", "bucket"))
            rest = store(_open_buckets(members, groups).join(rare.drop("rarest"), "vertex"), "open-texts")
            likely = likely_pairs(_all_open_pairs(rest, rule), sets, rule)
            links = confirmed_links(store(likely, "likely-pairs"), texts, rule)
        groups = store(connected_components(links.union(groups)), "near-groups")  # a group is a link of each member
        turn += 1
    members = store(sketched.groupBy("doc_id", "text_hash", "n_shingles", "vertex").agg(F.count(F.lit(1)).alias("rows"))
                    .join(groups, "vertex", "left")
                    .withColumn("component", F.coalesce("component", "vertex")), "near-members")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    smallest = store(members.where("component IS NOT NULL").groupBy("component").agg(F.min(order).alias("first")), "near-smallest")
    alone = F.col("component").isNull()
    return (members.withColumn("row", F.explode(F.expr("sequence(1, rows)"))).join(smallest, "component", "left")
            .select("doc_id", "text_hash", "n_shingles",
                    F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("component_id"),
                    (alone | order.eqNullSafe(F.col("first")) & (F.col("row") == 1)).alias("kept"), "rows"))


def rare_shingles(texts: DataFrame, rule: Matching) -> DataFrame:
    """vertex, n_shingles, parities and the rarest shingles of each text, in order; similar enough texts share one of these."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            shingles, n = np.unique(shingle_sets(batch.column(0), rule.shingle_words)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(shingles.view(np.int64)), pa.array(n)], ["shingle", "n"])

    counted = texts.select("text").mapInArrow(count, "shingle bigint, n bigint").groupBy("shingle").agg(F.sum("n").alias("n"))
    keys, counts = most_frequent(counted.where("n > 1"), "shingle", FREQUENT_SHINGLES)
    known = texts.sparkSession.sparkContext.broadcast((HashSet(keys), counts))

    def rarest(texts: pa.Array) -> list[pa.Array]:
        shingles, starts = shingle_sets(texts, rule.shingle_words)
        frequency = np.zeros(len(shingles), np.int64)
        at, index = known.value[0].find(shingles)
        frequency[at] = known.value[1][index]
        size = np.diff(starts)
        text = np.repeat(np.arange(len(texts)), size)
        order = np.lexsort((shingles, frequency, text))
        prefix = size - -(-size * rule.percent // 100) + 1
        chosen = order[np.arange(len(order)) - starts[text] < prefix[text]]
        bits = parities(shingles, starts).view(np.int64)
        return [pa.array(size), pa.ListArray.from_arrays(np.arange(len(bits) + 1, dtype=np.int32) * PARITY_WORDS, bits.ravel()),
                pa.ListArray.from_arrays(np.append(0, np.cumsum(prefix)).astype(np.int32), shingles[chosen].view(np.int64))]

    found = annotate(texts, rarest, "n_shingles bigint, parities array<bigint>, rarest array<bigint>", carry=["vertex"])
    return found.select("row.vertex", "n_shingles", "parities", "rarest")


def _with_groups(buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """The members of buckets with the group of each, stored; those in no group are one of their own."""
    return store(buckets.join(groups, "vertex", "left").withColumn("component", F.coalesce("component", "vertex")), "grouped")


def _open_buckets(buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """The members of buckets with several groups, with their own and the bucket's main group."""
    grouped = _with_groups(buckets, groups)
    parts = grouped.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"))
    mixed = store(parts.groupBy("bucket").agg(F.count(F.lit(1)).alias("groups"), F.max(F.struct("n", "component")).alias("main"))
                  .where("groups > 1").select("bucket", F.col("main.component").alias("main")), "mixed-buckets")
    return store(grouped.join(mixed, "bucket"), "open-buckets")


def _hub_pairs(buckets: DataFrame, groups: DataFrame, turn: int) -> DataFrame:
    """Each vertex (a) with the hubs (b) in other groups that most of its buckets name, stored.

    The hub is the member that meets most others over all its buckets, as a
    text from which many copies were made does. Later turns pass over some
    members, always different ones, so that others become hubs.
    """
    grouped = _with_groups(buckets, groups)
    passed = F.pmod(F.xxhash64("vertex", F.lit(turn)), F.lit(turn + 1)) != 0
    first = F.min(F.struct(passed.alias("passed"), (-F.col("central")).alias("order"), "vertex", "component"))
    hubs = store(grouped.groupBy("bucket").agg(first.alias("hub"), F.min("component").alias("least"), F.max("component").alias("most"))
                 .where("least < most").select("bucket", "hub"), "hubs")
    named = (grouped.join(hubs, "bucket").where("component <> hub.component")
             .groupBy(F.col("vertex").alias("a"), F.col("hub.vertex").alias("b")).agg(F.count(F.lit(1)).alias("times")))
    by_times = Window.partitionBy("a").orderBy(F.desc("times"), "b")  # no more rows than there are bands
    return store(named.withColumn("rank", F.row_number().over(by_times)).where(F.col("rank") <= NEAREST).select("a", "b"), "hub-pairs")


def _all_open_pairs(rest: DataFrame, rule: Matching) -> DataFrame:
    """Pairs in different groups that share a rare shingle early enough to be similar.

    What stands behind the first shared shingle bounds how much two sets have
    in common, and the bits in which their parities differ how much they have
    not. Members of a bucket's main group meet only the others.
    """
    other = rest.select("bucket", F.col("vertex").alias("b"), F.col("component").alias("other"),
                        F.col("n_shingles").alias("m"), F.col("place").alias("other_place"), F.col("parities").alias("other_parities"))
    common = F.least(F.col("n_shingles") - F.col("place"), F.col("m") - F.col("other_place"))
    apart = sum(F.bit_count(F.col("parities")[k].bitwiseXOR(F.col("other_parities")[k])) for k in range(PARITY_WORDS))
    return (rest.where("component <> main").join(other, "bucket")
            .where("component <> other AND (other = main OR component < other)")
            .where(common * (100 + rule.percent) >= (F.col("n_shingles") + F.col("m")) * rule.percent)
            .where(apart * (100 + rule.percent) <= (F.col("n_shingles") + F.col("m")) * (100 - rule.percent))
            .select(F.least("vertex", "b").alias("a"), F.greatest("vertex", "b").alias("b")).distinct())
