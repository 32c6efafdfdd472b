"""Shards against a search over all contiguous divisions, and their placement laws."""

import random
import zlib
from itertools import combinations

import numpy as np
import pytest

from nftlake.llm import shards


@pytest.mark.parametrize("points", [4, 65_536])
def test_no_division_has_a_smaller_largest_shard(spark, monkeypatch, points):
    monkeypatch.setattr(shards, "POINTS", points)
    r = random.Random(points)
    for n, parts in ((1, 3), (2, 3), (9, 3), (12, 4)):
        ends = np.cumsum([r.choice([1, 2, 3, 9, 40]) for _ in range(n)]).tolist()
        cuts = shards.minimax_cuts(spark.createDataFrame([(e,) for e in ends], "end long"), ends[-1], parts)
        assert set(cuts) <= {0, *ends} and len(cuts) == parts - 1

        def largest(c):
            return max(np.diff([0, *c, ends[-1]]))

        assert largest(cuts) == min(largest(c) for k in range(parts) for c in combinations(ends, k))


def test_heavy_texts_stand_alone_and_the_rest_is_even(spark):
    texts = ["a" * 30_000, "b" * 9_000] + [f"{i:92}" for i in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = shards.shard_documents(docs, 6).groupBy("shard").sum("size").collect()
    assert sorted(r[1] for r in got) == [7500] * 4 + [9008, 30_008]


def test_documents_are_placed_once_with_equal_texts_together(spark):
    r = random.Random(1)
    texts = ["é" * r.randint(0, 400) for _ in range(300)] + [None, "", "x" * 90_000] + ["copied text"] * 2000
    rows = [(None if i == 7 else i % 2290, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, size string").repartition(5)
    got = shards.shard_documents(docs, 5).collect()
    crc = {}
    assert sorted((g.size, g.text_crc32) for g in got) == sorted(
        (len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for t in texts)
    for g in got:
        assert crc.setdefault(g.text_crc32, g.shard) == g.shard
    for k in range(5):
        assert sorted(g.slot for g in got if g.shard == k) == list(range(sum(g.shard == k for g in got)))
    assert shards.shard_documents(docs.limit(0), 5).count() == 0
