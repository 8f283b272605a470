"""Connected components against a plain union-find on random and awkward graphs."""

from __future__ import annotations

import random

from ledgerline.operators.components import connected_components


def expected(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None and b is not None and a != b:
            low, high = sorted((find(a), find(b)))
            parent[high] = low
    return {x: find(x) for x in parent}


def check(spark, edges):
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(found) == len({r["node"] for r in found})
    assert {r["node"]: r["component"] for r in found} == expected(edges)


def test_path_star_loops_and_nulls(spark):
    path = [(i, i + 1) for i in range(40)]
    star = [(100, 100 + i) for i in range(1, 60)]
    check(spark, path + star + [(7, 7), (None, 3), (300, None), (1, 0), (1, 0)])


def test_random_graph(spark):
    rng = random.Random(5)
    check(spark, [(rng.randrange(300), rng.randrange(300)) for _ in range(170)])


def test_no_edges(spark):
    check(spark, [])
