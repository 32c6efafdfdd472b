"""Languages of documents, as mixtures.

Each language is a distribution over short letter sequences, counted over
all labelled training documents. A document is a bag of words, each written
in one of the languages. Expectation-maximisation estimates the share of
every language; languages are then dropped, smallest share first, while
that raises the likelihood less a penalty per language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nftlake.llm.encoding import in_slices

BUCKETS = 1 << 16
UNKNOWN = "und"
# Letters in lower case; every other ASCII byte separates words. Bytes above 127 belong to letters.
_FOLD = np.full(256, 32, "u1")
_FOLD[128:] = np.arange(128, 256)
_FOLD[97:123] = _FOLD[65:91] = np.arange(97, 123)


def grams(raw: np.ndarray) -> np.ndarray:
    """The bucket of the four bytes that start at each position of folded text (padded with spaces)."""
    b = np.concatenate([raw, np.full(3, 32, "u1")]).astype("u4")
    code = b[:-3] | b[1:-2] << 8 | b[2:-1] << 16 | b[3:] << 24
    return ((code * np.uint32(2654435761)) >> np.uint32(16)).astype("u2")


def folded(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """All texts as folded bytes, each after a space, and where each starts."""
    parts = [b" " + (t or "").encode("utf-8", "replace") + b" " for t in texts]
    starts = np.cumsum([0, *map(len, parts)])
    return _FOLD[np.frombuffer(b"".join(parts), "u1")], starts


def count_grams(labelled: DataFrame) -> dict[str, np.ndarray]:
    """Sequence counts of each language over all rows of (text, lang)."""

    def count(batches: Iterator) -> Iterator:
        import pyarrow as pa

        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in in_slices(batch):
                langs = np.array(part.column("lang").to_pylist(), object)
                texts = np.array(part.column("text").to_pylist(), object)
                for lang in set(langs):
                    raw, _ = folded(texts[langs == lang].tolist())
                    here = np.bincount(grams(raw)[raw != 32], minlength=BUCKETS)
                    counts[lang] = counts.get(lang, 0) + here
        for lang, c in counts.items():
            used = np.flatnonzero(c)
            yield pa.RecordBatch.from_pydict(
                {"lang": [lang] * len(used), "gram": pa.array(used, pa.int32()), "n": pa.array(c[used], pa.int64())})

    parts = labelled.mapInArrow(count, "lang string, gram int, n long")
    # One array of fixed size per language.
    total = parts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).groupBy("lang").agg(
        F.collect_list("gram").alias("gram"), F.collect_list("n").alias("n")).orderBy("lang").collect()
    out = {}
    for r in total:
        out[r.lang] = np.zeros(BUCKETS)
        out[r.lang][r.gram] = r.n
    return out


def mixtures(likelihood: np.ndarray, starts: np.ndarray, rounds: int = 8) -> np.ndarray:
    """Language shares of each document from word likelihoods; ``starts`` holds each document's first word.

    Shares of dropped languages are zero.
    """
    n_docs, n_langs = len(starts), likelihood.shape[1]
    words = np.diff(np.append(starts, len(likelihood)))
    penalty = 0.5 * np.log(words + 1) + 1
    share = np.full((n_docs, n_langs), 1 / n_langs)

    def fit(share: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        for _ in range(rounds):
            joint = np.repeat(share, words, axis=0) * likelihood
            total = joint.sum(1)
            share = np.add.reduceat(joint / total[:, None], starts, axis=0) / words[:, None]
        value = np.add.reduceat(np.log((np.repeat(share, words, axis=0) * likelihood).sum(1)), starts)
        return share, value

    share, value = fit(share)
    for _ in range(n_langs - 1):
        kept = share > 0
        smallest = np.where(kept, share, 2).argmin(1)
        fewer = share.copy()
        fewer[np.arange(n_docs), smallest] = 0
        several = kept.sum(1) > 1
        fewer[~several] = share[~several]
        less, its_value = fit(fewer / fewer.sum(1)[:, None])
        better = several & (its_value > value - penalty)
        if not better.any():
            break
        share[better], value[better] = less[better], its_value[better]
    return share


def predict_language(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Adds lang_pred, score and languages (share by language) to (doc_id, text), learning from (text, lang).

    ``score`` is the share of the predicted language. NULL texts and texts
    without a letter get 'und' and score 0, as do all texts if nothing is
    labelled. Rows without a label or text are not learnt from.
    """
    counts = count_grams(labelled.select("text", "lang").where("text is not null and lang is not null"))
    names = list(counts)
    # Add-a-tenth smoothing; likelihoods are per sequence.
    table = np.log(np.array([(c + 0.1) / (c.sum() + 0.1 * BUCKETS) for c in counts.values()], "f4").T.copy()) \
        if names else np.zeros((BUCKETS, 0), "f4")

    def predict(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            for part in in_slices(batch, characters=1_000_000):
                texts = part.column("text").to_pylist()
                raw, doc_starts = folded(texts)
                letter = raw != 32
                first = np.flatnonzero(letter[1:] & ~letter[:-1]) + 1
                pred, score = [UNKNOWN] * len(texts), np.zeros(len(texts))
                shares: list = [[] for _ in texts]
                if len(first) and names:
                    doc = np.searchsorted(doc_starts, first, "right") - 1
                    each = table[grams(raw)] * letter[:, None]
                    words = np.add.reduceat(each, first, axis=0)
                    likelihood = np.exp(np.maximum(words - words.max(1)[:, None], -30))
                    with_words, starts = np.unique(doc, return_index=True)
                    mix = mixtures(likelihood, starts)
                    for d, m in zip(with_words.tolist(), mix, strict=True):
                        if any(map(str.isalpha, texts[d])):
                            best = int(m.argmax())
                            pred[d], score[d] = names[best], min(1.0, m[best])
                            shares[d] = [(names[i], float(m[i])) for i in np.flatnonzero(m)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(pred), pa.array(score),
                     pa.array(shares, pa.map_(pa.string(), pa.float64()))], ["doc_id", "lang_pred", "score", "languages"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        predict, "doc_id long, lang_pred string, score double, languages map<string,double>")


def held_out(doc_id: Column | str, folds: int = 3, fold: int = 1) -> Column:
    """Whether a document belongs to the fold kept for testing, by the CRC-32 of its id."""
    c = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(c.cast("string").cast("binary")) % folds == fold, F.lit(False))
