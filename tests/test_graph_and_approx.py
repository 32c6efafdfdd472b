"""Graph jobs against direct computations, and approximate aggregates within their stated error."""

import math
import os

import numpy as np

from nftlake.functions.wei import ZERO_ADDRESS
from nftlake.operators import graph
from nftlake.sources.tables import read_transfers


def _pairs(df):
    return [(r["from_address"], r["to_address"]) for r in df.select("from_address", "to_address").collect()]


def _usable(a):
    return a is not None and a != ZERO_ADDRESS


def test_communities_match_union_find(spark, data_root):
    t = read_transfers(spark, os.path.join(data_root, "odd"))
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in _pairs(t):
        for x in (a, b):
            if _usable(x):
                parent.setdefault(x, x)
        if _usable(a) and _usable(b):
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    want = {}
    for x in parent:
        want.setdefault(find(x), []).append(x)
    expected = {x: (min(m), len(m)) for m in want.values() for x in m}
    got = {r["address"]: (r["community"], r["size"]) for r in graph.wallet_communities(t).collect()}
    assert got == expected


def test_wallet_rank_matches_the_fixed_point(spark, data_root):
    t = read_transfers(spark, os.path.join(data_root, "sf0.001"))
    pairs = _pairs(t)
    nodes = sorted({x for p in pairs for x in p if _usable(x)})
    ix = {a: i for i, a in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b in pairs:
        if _usable(a) and _usable(b) and a != b:
            w[ix[a], ix[b]] += 1
    out = w.sum(axis=1)
    rank = np.full(n, 1.0 / n)
    for _ in range(2000):
        d = rank[out == 0].sum()
        flow = (rank[out > 0] / out[out > 0]) @ w[out > 0]
        rank = 0.15 / n + 0.85 * (flow + d / n)
    got = {r["address"]: r["rank"] for r in graph.wallet_rank(t).collect()}
    assert set(got) == set(nodes)
    for a in nodes:
        assert abs(got[a] - rank[ix[a]]) <= 1e-4 * rank[ix[a]]
