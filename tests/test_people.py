"""Linking people across jobs, against union-find in plain Python."""

from __future__ import annotations

import random

import pytest
from lineproof.plans.people import smallest_linked


def smallest(pairs) -> dict:
    least = {}
    def root(x):
        while least.setdefault(x, x) != x:
            x = least[x]
        return x
    for a, b in pairs:
        a, b = sorted((root(a), root(b)))
        least[b] = a
    return {x: root(x) for x in least}


def test_long_chains_and_hubs(spark, scratch):
    chain = [(i, i + 1) for i in range(100, 160)]
    hub = [(500, i) for i in range(200, 260)]
    pairs = chain + hub + [(7, 7)]
    random.Random(3).shuffle(pairs)
    found = smallest_linked(spark.createDataFrame(pairs, "a bigint, b bigint"), scratch).collect()
    assert {r.vertex: r.least for r in found} == {x: least for x, least in smallest(pairs).items() if x != least}
    assert len(found) == len({r.vertex for r in found})
