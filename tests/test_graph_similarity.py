"""Graph and similarity operators against brute-force versions on small made-up inputs."""

import itertools
import re

import numpy as np

from trialgrid.operators import graph


def test_connected_components_match_union_find(spark):
    edges = [("b", "a"), ("c", "b"), ("e", "d"), ("f", "f"), ("h", "g"), ("g", "i"), ("i", "j"), ("k", "j")]
    names = sorted({x for e in edges for x in e} | {"z"})
    parent = {n: n for n in names}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    want = {}
    for n in names:
        want.setdefault(find(n), []).append(n)
    want = {n: (min(g), len(g)) for g in want.values() for n in g}
    nodes = spark.createDataFrame([(n,) for n in names], "node string")
    got = graph.connected_components(nodes, spark.createDataFrame(edges, "src string, dst string"))
    assert {r[0]: (r[1], r[2]) for r in got.collect()} == want


def test_pagerank_matches_power_iteration(spark):
    edges = [("a", "b", 2.0), ("b", "c", 1.0), ("a", "c", 1.0), ("c", "d", 3.0), ("e", "f", 1.0)]
    names = ["a", "b", "c", "d", "e", "f", "lonely"]
    idx = {n: i for i, n in enumerate(names)}
    n = len(names)
    w = np.zeros((n, n))
    for a, b, x in edges:
        w[idx[a], idx[b]] += x
        w[idx[b], idx[a]] += x
    tot = w.sum(1)
    p = np.divide(w, tot[:, None], out=np.zeros_like(w), where=tot[:, None] > 0)
    r = np.full(n, 1 / n)
    while True:
        nr = 0.15 / n + 0.85 * (p.T @ r + r[tot == 0].sum() / n)
        if np.abs(nr - r).max() <= 1e-12:
            r = nr
            break
        r = nr
    nodes = spark.createDataFrame([(x,) for x in names], "node string")
    got = {row[0]: row[1] for row in graph.pagerank(nodes, spark.createDataFrame(edges, "a string, b string, w double")).collect()}
    assert max(abs(got[x] - r[idx[x]]) for x in names) < 1e-10
    assert abs(sum(got.values()) - 1) < 1e-9


def _shingles(t):
    words = re.findall(r"[^\W_]+", t.lower())
    return {" ".join(words[i:i + 3]) for i in range(len(words) - 2)} if len(words) >= 3 else {" ".join(words)}
