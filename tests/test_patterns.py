"""Chains of events against a plain search over all triples."""

from __future__ import annotations

import random
from itertools import product

from tidemark.operators import patterns


def test_chains_equal_a_search_over_all_triples(spark):
    rng, hour = random.Random(1), patterns.HOUR_MS
    rows = [(i, rng.choice("pq"), rng.choice("abcx"), rng.choice([hour, 5 * hour]) + rng.randint(-40, 40)) for i in range(150)]
    events = spark.createDataFrame(rows, "id long, key string, kind string, at long").repartition(3)
    for within in (5, 30):
        got = {r["id"]: r["started_ms"] for r in patterns.chains(events, "key", "at", "kind", "abc", within).collect()}
        want = {}
        for (_, k, x, a), (_, m, y, b), (i, n, z, c) in product(rows, repeat=3):
            if k == m == n and (x, y, z) == ("a", "b", "c") and a < b < c <= a + within:
                want[i] = max(a, want.get(i, a))
        assert got == want and want


def test_a_step_may_occur_twice(spark):
    events = spark.createDataFrame([(1, "p", "a", 10), (2, "p", "a", 10), (3, "p", "a", 12), (4, "p", "a", 30)], "id long, key string, kind string, at long")
    found = patterns.chains(events, "key", "at", "kind", ["a", "a"], 5).collect()
    assert [(r["id"], r["started_ms"]) for r in found] == [(3, 10)]
