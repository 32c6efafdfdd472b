"""Ranked search against scores worked out document by document. Texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from nftlake.llm import ranked_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def scored(docs, items, k):
    counts = [(i, Counter(words(t))) for i, t in docs]
    lengths = [sum(c.values()) for _, c in counts]
    n, total = sum(x > 0 for x in lengths), sum(lengths)
    df = Counter(w for _, c in counts for w in c)
    out = []
    for item, text in items:
        found = []
        for (doc, c), length in zip(counts, lengths):
            score = 0
            for w in set(words(text)) & set(c):
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1)))
                score += weight * (10**9 * c[w] // (1000 * c[w] + 20 * (50 + 50 * length * n // total)))
            if score and doc is not None:
                found.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(found)[:k], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def texts():
    r = random.Random(2)
    vocabulary = ["".join(r.choices("abcdé", k=3)) for _ in range(150)]
    some = [" ".join(vocabulary[min(int(r.expovariate(0.05)), 149)] for _ in range(r.randint(0, 60))) for _ in range(700)]
    docs = [*enumerate(some + some[:80]), (900, None), (901, "?!"), (None, some[3]), (902, "Aab-" * 30_000)]
    return docs, [(i, some[i * 7].upper() + "!") for i in range(20)] + [(50, None), (51, "unheard of words")]


@pytest.mark.parametrize("k", [1, 5, 50])
def test_ranks_equal_full_scoring(spark, texts, k):
    docs, items = texts
    stored = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, score string").repartition(3)
    asked = spark.createDataFrame(items, "item_id long, text string")
    assert sorted(tuple(r) for r in ranked_search.ranked_documents(stored, asked, k).collect()) == scored(docs, items, k)


def test_queries_in_several_blocks_give_the_same(spark, texts, monkeypatch):
    docs, items = texts
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 1500)
    stored, asked = (spark.createDataFrame(t, f"{c} long, text string") for t, c in ((docs, "doc_id"), (items, "item_id")))
    assert sorted(tuple(r) for r in ranked_search.ranked_documents(stored, asked, 5).collect()) == scored(docs, items, 5)
    assert ranked_search.ranked_documents(stored.limit(0), asked).count() == 0
    assert ranked_search.ranked_documents(stored, asked.limit(0)).count() == 0


def test_accumulators_stop_without_losing_a_document():
    r = np.random.default_rng(1)
    for _ in range(300):
        n, k = 60, int(r.integers(1, 8))
        terms = [(np.flatnonzero(held), r.integers(1, 50 // (t + 1) + 2, held.sum()))
                 for t in range(6) if (held := r.random(n) < 0.1 * (t + 1)).any()]
        whole = np.zeros(n, "i8")
        for places, part in terms:
            whole[places] += part
        floor = int(r.integers(0, 60))
        found, score = ranked_search.best_of_slice(terms, n, k, floor)
        want = [d for d in np.lexsort((np.arange(n), -whole))[:k] if whole[d] >= max(floor, 1)]
        assert set(want) <= set(found.tolist()) and (score == whole[found]).all()
