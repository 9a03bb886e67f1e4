"""Repair of conversations whose turns were lost, repeated, emptied, cut short or given to the wrong speaker.

A sound conversation is an optional system turn and then pairs of a user and
an assistant turn. The cheapest edits that lead there are found by a dynamic
programme over the turns in order, with four states: nothing yet, after the
system turn, after a user turn and after an assistant turn.

The programme runs as a stream: the turns are dealt by conversation and sorted
by place, and each task carries the costs of the four states from one Arrow
batch to the next. It sees a few bytes of every turn and never its text. What
it must remember of each turn, the best way into every state, takes five bytes;
full blocks of them are set aside compressed, so that a conversation of many
millions of turns fits into a task.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import product

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lineproof.llm.frames import store

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5  # of leaving a truncated turn in place
SPEAKERS = {"s": "system", "u": "user", "a": "assistant"}
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}  # state and speaker to state
START, FINAL = 0, (0, 3)
SOUND_PAIRS = ("su", "ua", "au")
BLOCK = 1 << 20  # turns whose ways back are kept uncompressed

FOUND_SCHEMA = ("conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
                "cost bigint, edits string")
EDITS_OF_TURN = "((?:I[ua])*(?:[KR][sua]|D)|(?:I[ua])+$)"


def number_turns(turns: DataFrame) -> DataFrame:
    """The turns with place (from 1, within the conversation), fault and initial, stored.

    Turns stand in the order of ``turn``, nulls first, and of role and text
    where that is equal. A null role or text counts as one space. The fault is
    the first that holds: blank (no visible character), duplicate (an earlier
    turn of the conversation has the same role and text), truncated (the last
    visible character is none of ``.!?``).
    """
    named = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    last = F.substring(F.rtrim(F.translate("text", "\t\n\x0b\x0c\r", "     ")), -1, 1)
    placed = named.withColumn("place", F.row_number().over(in_order).cast("bigint"))
    fault = (F.when(last == "", "blank").when(F.row_number().over(same) > 1, "duplicate")
             .when(~last.isin(".", "!", "?"), "truncated"))
    return store(placed.withColumn("fault", fault).withColumn("initial", F.substring("role", 1, 1)), "turns")


@lru_cache(maxsize=None)
def _ways(initial: str, fault: str | None) -> list[tuple[int, int, int, str, str]]:
    """The ways past one turn: state before and after, cost, edits, and the edits with the speakers they lead to.

    Missing turns may be inserted before the turn is edited; more than two never pay.
    """
    edits = [(DELETE, "")]
    if fault not in ("blank", "duplicate"):
        edits += [(KEEP, initial), (REROLE, "u"), (REROLE, "a")]
    best: dict[tuple[int, int], tuple] = {}
    for before, inserted, (edit, speaker) in product(range(4), range(3), edits):
        state, speakers = _with_insertions(before, inserted)
        if state is None:
            continue
        after = state if edit == DELETE else NEXT.get((state, speaker))
        if after is None:
            continue
        cost = inserted * COSTS[INSERT] + COSTS[edit] + (TRUNCATED_COST if fault == "truncated" and edit != DELETE else 0)
        way = (cost, INSERT * inserted + edit, _spoken(speakers) + edit + speaker)
        best[before, after] = min(best.get((before, after), way), way)
    return [(before, after, *way) for (before, after), way in sorted(best.items())]


def _with_insertions(state: int | None, inserted: int) -> tuple[int | None, str]:
    """The state after inserting the turns that fit next, and their speakers."""
    speakers = ""
    for _ in range(inserted):
        speaker = "a" if state == 2 else "u"
        state = NEXT.get((state, speaker))
        speakers += speaker
    return state, speakers


def _spoken(speakers: str) -> str:
    return "".join(INSERT + speaker for speaker in speakers)


class Repair:
    """The programme over one conversation: feed it the turns in order, then ask for the edits."""

    def __init__(self) -> None:
        self.costs: list[tuple[int, int] | None] = [(0, 0), None, None, None]  # cost, and rank of the edits among the states
        self.kinds: dict[tuple, int] = {}
        self.back = bytearray()
        self.blocks: list[bytes] = []
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
        self.first = self.last = self.initial = None
        self.distinct = 0

    def add(self, turn: int | None, initial: str, fault: str | None) -> None:
        if fault:
            self.counts[fault] += 1
        if self.initial is not None and self.initial + initial not in SOUND_PAIRS:
            self.counts["illegal"] += 1
        self.initial = initial
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.distinct += 1
        kind = (initial if initial in SPEAKERS else "", fault)
        best: list[tuple | None] = [None] * 4
        for number, (before, after, cost, edits, _) in enumerate(_ways(*kind)):
            if self.costs[before] is not None:
                total, rank = self.costs[before]
                way = (total + cost, rank, edits, number)
                if best[after] is None or way < best[after]:
                    best[after] = way
        # Edits up to here all end with an edit of this turn, so none begins another, and their order lasts.
        ranks = {x: i for i, x in enumerate(sorted({way[1:3] for way in best if way}))}
        self.costs = [way and (way[0], ranks[way[1:3]]) for way in best]
        self.back += bytes([self.kinds.setdefault(kind, len(self.kinds)), *(way[3] if way else 0 for way in best)])
        if len(self.back) >= 5 * BLOCK:
            self.blocks.append(zlib.compress(self.back, 1))
            self.back = bytearray()

    def edits(self) -> tuple[int, str]:
        """The least cost and the edits in order; of equally cheap ones those whose letters come first in ASCII order."""
        ends = []
        for state, reached in enumerate(self.costs):
            for inserted in range(3):
                end, speakers = _with_insertions(state, inserted)
                if reached is not None and end in FINAL:
                    ends.append((reached[0] + inserted * COSTS[INSERT], reached[1], INSERT * inserted, _spoken(speakers), state))
        cost, _, _, last, state = min(ends)
        parts, kinds = [last], list(self.kinds)
        for block in (self.back, *map(zlib.decompress, reversed(self.blocks))):
            edits = []
            for at in range(len(block) - 5, -1, -5):
                state, _, _, _, spoken = _ways(*kinds[block[at]])[block[at + 1 + state]]
                edits.append(spoken)
            parts.append("".join(reversed(edits)))
        return cost, "".join(reversed(parts))

    def row(self, conv_id: int | None) -> tuple:
        gaps = self.last - self.first + 1 - self.distinct if self.distinct else 0
        return conv_id, gaps, *self.counts.values(), *self.edits()


def find_repairs(numbered: DataFrame) -> DataFrame:
    """One row for each conversation of ``number_turns``: what is wrong with it and the cheapest edits that mend it.

    Returns conv_id; gaps (turn numbers missing between the first and the
    last); blank, duplicate and truncated turns; illegal (neighbours whose
    roles cannot follow each other); cost; and edits: K (keep), R (change the
    role) or D (delete) for each turn, I for each inserted one, all but D
    followed by the initial of the role that the turn then has. A null conv_id
    is a conversation like any other.
    """
    def repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None
        columns = [c.split()[0] for c in FOUND_SCHEMA.split(", ")]
        for batch in batches:
            done = []
            for conv_id, turn, initial, fault in zip(*(batch[c].array.tolist() for c in ("conv_id", "turn", "initial", "fault"))):
                conv_id = None if pd.isna(conv_id) else int(conv_id)
                if state is None or conv_id != current:
                    if state is not None:
                        done.append(state.row(current))
                    current, state = conv_id, Repair()
                state.add(None if pd.isna(turn) else int(turn), initial, fault or None)
            yield pd.DataFrame(done, columns=columns)
        if state is not None:
            yield pd.DataFrame([state.row(current)], columns=columns)

    # As text, ids and turns with nulls keep all their digits in pandas.
    narrow = numbered.select(F.col("conv_id").cast("string"), F.col("turn").cast("string"), "initial", "fault", "place")
    return (narrow.repartition("conv_id").sortWithinPartitions("conv_id", "place")
            .mapInPandas(repair, FOUND_SCHEMA))


def edit_letters(edits: Column) -> Column:
    """The edits alone, without the roles they lead to."""
    return F.translate(edits, "".join(SPEAKERS), "")


def repaired_turns(numbered: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns that the edits leave: conv_id, place, part, role and text.

    They are in order of place, that of the turn that was kept, and part:
    inserted turns, whose text is empty, come before the turn at their place.
    """
    by_turn = repairs.select(F.col("conv_id").alias("repaired"),
                             F.posexplode(F.regexp_extract_all("edits", F.lit(EDITS_OF_TURN), 1)).alias("at", "edits"))
    edits = (by_turn.select("repaired", (F.col("at") + 1).cast("bigint").alias("at"),
                            F.posexplode(F.regexp_extract_all("edits", F.lit("([KRI][sua])"), 1)).alias("part", "edit")))
    role = F.create_map(*[F.lit(x) for pair in SPEAKERS.items() for x in pair])[F.substring("edit", 2, 1)]
    turns = numbered.select("conv_id", "place", "role", "text")
    joined = edits.join(turns, F.col("repaired").eqNullSafe(F.col("conv_id")) & (F.col("at") == F.col("place")), "left")
    return joined.select(F.col("repaired").alias("conv_id"), F.col("at").alias("place"), "part",
                         F.when(F.col("edit").startswith(KEEP), F.col("role")).otherwise(role).alias("role"),
                         F.when(F.col("edit").startswith(INSERT), "").otherwise(F.col("text")).alias("text"))
