"""Groups of near duplicates against comparing all pairs. Texts are made up for the tests."""

import random

import pytest

from nftlake.llm import jaccard


def shingles(text, k):
    words = (text or "").lower().split()
    return {tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def compared(docs, k, percent):
    sets = [shingles(t, k) for _, t in docs]
    group = list(range(len(docs)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in range(len(docs)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                group[root(i)] = root(j)
    least = {}
    for i, (doc, _) in enumerate(docs):
        least[root(i)] = min(doc, least.get(root(i), doc))
    return sorted((doc, len(sets[i]), least[root(i)]) for i, (doc, _) in enumerate(docs))


@pytest.fixture(scope="module")
def documents():
    """Short and long texts, their copies with some words changed, and passages that unrelated texts share."""
    r = random.Random(7)
    word = lambda: "".join(r.choices("abcdefgh", k=4))
    passages = [" ".join(word() for _ in range(n)) for n in (6, 40, 60)]
    texts = [None, "", " \t", "one", "one two", "ONE two", "one two three four", "one two three four"]
    for _ in range(60):
        base = [word() for _ in range(int(r.lognormvariate(3.3, 1)) + 1)]
        texts.append(" ".join(base + [p for p in passages if r.random() < 0.5]))
        for _ in range(r.choice([0, 1, 3, 12])):
            copy = texts[-1].split()
            for _ in range(r.randint(0, max(1, len(copy) // 40))):
                at = r.randrange(len(copy))
                copy[at:at + r.choice([0, 1])] = [word()]
            texts.append(" ".join(copy))
    return [(3 * i % len(texts) if len(texts) % 3 else i, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("words,percent", [(5, 80), (4, 85), (1, 50)])
def test_groups_equal_all_pairs(spark, documents, words, percent):
    docs = spark.createDataFrame([(*d, "clash") for d in documents], "doc_id long, text string, first string").repartition(4)
    got = sorted(tuple(r) for r in jaccard.near_duplicate_documents(docs, words, percent).collect())
    assert got == compared(documents, words, percent)


def test_frequent_shingles_and_small_tiles_lose_no_link(spark, documents, monkeypatch):
    monkeypatch.setattr(jaccard, "TILE", 5)
    monkeypatch.setattr(jaccard, "FREQUENT", 1 / 20)
    docs = spark.createDataFrame(documents, "doc_id long, text string").repartition(2)
    got = sorted(tuple(r) for r in jaccard.near_duplicate_documents(docs, 4, 85).collect())
    assert got == compared(documents, 4, 85)
