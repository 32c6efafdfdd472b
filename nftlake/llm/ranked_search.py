"""The best documents for each of many queries, by the words that they share.

Every task inverts its documents: for each word of any query, the documents
that hold it. A query then goes through its words, the rarest first, and
adds each word's part of the score to the documents' accumulators. Once the
words left cannot lift a new document to the k-th best score so far, no
accumulator is opened any more; those there are go on exactly. The k-th best
of a task's earlier documents counts as well, so later ones open few.

Scores are whole numbers. A word's weight falls with the documents that hold
it; its repeats count less and less, and the less the longer the document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nftlake.llm.encoding import in_slices
from nftlake.llm.storage import written
from nftlake.llm.words import MARKS, word_hashes
from nftlake.operators.ranking import top_k_per_group

# Text of the queries that are answered in one pass over the documents.
QUERY_BYTES = 32_000_000
_NO_ID = -(2**63)
INDEX = "docs binary, lengths binary, terms binary, places binary, counts binary, n_docs long, n_terms long"


def invert(batches: Iterator, vocabulary: np.ndarray) -> Iterator:
    """One index of each batch: documents with their lengths, and postings by term of ``vocabulary``."""
    import pyarrow as pa
    import pyarrow.compute as pc

    for batch in batches:
        ids = pc.fill_null(batch.column("doc_id"), _NO_ID).to_numpy(zero_copy_only=False)
        lengths, keys, counts, start = [], [], [], 0
        for part in in_slices(batch):
            hashes, bounds = word_hashes(part.column("text").cast(pa.binary()).to_pylist(), MARKS)
            lengths.append(np.diff(bounds))
            doc = np.repeat(np.arange(start, start + part.num_rows), lengths[-1])
            start += part.num_rows
            term = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            known = vocabulary[term] == hashes
            key, count = np.unique(term[known] * len(ids) + doc[known], return_counts=True)
            keys.append(key)
            counts.append(count)
        if not lengths:
            continue
        n, key, count = np.concatenate(lengths), np.concatenate(keys), np.concatenate(counts)
        order = np.argsort(key, kind="stable")
        term, doc = np.divmod(key[order], len(ids))
        used, place = np.unique(doc, return_inverse=True)
        held = [ids[used], n[used].astype("i8"), term.astype("u4"), place.astype("u4"), count[order].astype("u4")]
        yield pa.RecordBatch.from_arrays(
            [pa.array([a.tobytes()], pa.binary()) for a in held] + [pa.array([int(v)]) for v in ((n > 0).sum(), n.sum())],
            [c.split()[0] for c in INDEX.split(", ")])


def best_of_slice(terms: list[tuple[np.ndarray, np.ndarray]], n_docs: int, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents that may be among the ``k`` best of a query, with their exact scores.

    ``terms`` holds the places of documents and their parts of the score for
    each word, the rarest word first. ``floor`` is a score that k documents
    elsewhere reach already. Ties with it are kept.
    """
    left = np.cumsum([0] + [int(part.max()) for _, part in reversed(terms)])[::-1].tolist()
    score, open_to_new, found = np.zeros(n_docs, "i8"), True, None
    for (places, part), most in zip(terms, left):
        if open_to_new:
            reached = score[score > 0] if most >= floor else ()
            if len(reached) >= k:
                floor = max(floor, int(np.partition(reached, len(reached) - k)[len(reached) - k]))
            if most < floor:
                open_to_new, found = False, np.flatnonzero(score)
        if open_to_new:
            score[places] += part
            continue
        found = found[score[found] + most >= floor]
        if not len(found):
            break
        at = np.minimum(np.searchsorted(places, found), len(places) - 1)
        same = places[at] == found
        score[found[same]] += part[at[same]]
    found = np.flatnonzero(score) if found is None else found
    found = found[score[found] >= max(floor, 1)]
    return found, score[found]


def ranked_documents(docs: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` documents (doc_id, text) with the highest scores for each query (item_id, text).

    Returns item_id, rank (from 1), doc_id and score; equal scores go by
    doc_id. Words are runs of letters, digits and non-ASCII characters, A-Z
    lower-cased. Documents without any word of a query are left out, so a
    query may have fewer than ``k`` rows or none. NULL texts have no words.
    Documents without an id count in the statistics but are not returned.
    Queries that share an item_id are one query with the words of all.
    Repeated documents are ranked one by one; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    queries = queries.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    blocks = 1 + (queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES
    found = [_search(docs, queries.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == b), k) for b in range(blocks)]
    best = found[0]
    for more in found[1:]:
        best = best.unionByName(more)
    ranked = top_k_per_group(best, ["item_id"], [F.desc("score"), F.asc("doc_id")], k, F.col("doc_id"))
    return ranked.select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")


def _search(docs: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """At most ``k`` candidates from every task for each query of one block."""
    asked: dict[int | None, np.ndarray] = {}
    for item, text in queries.collect():
        hashes = word_hashes([(text or "").encode()], MARKS)[0]
        asked[item] = np.unique(np.concatenate([asked.get(item, hashes[:0]), hashes]))
    vocabulary = np.unique(np.concatenate([*asked.values(), np.zeros(1, "u8")]))
    index = written(docs.mapInArrow(lambda batches: invert(batches, vocabulary), INDEX), "index")
    n_docs, n_terms = (v or 0 for v in index.agg(F.sum("n_docs"), F.sum("n_terms")).first())

    def holders(batches: Iterator) -> Iterator:
        import pyarrow as pa

        total = np.zeros(len(vocabulary), "i8")
        for batch in batches:
            for terms in batch.column("terms").to_pylist():
                total += np.bincount(np.frombuffer(terms, "u4"), minlength=len(total))
        term = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(total[term])], ["term", "n"])

    df = np.zeros(len(vocabulary), "i8")
    for term, n in index.select("terms").mapInArrow(holders, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        df[term] = n
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in df.tolist()], "i8")
    rarest_first = {item: sorted(np.searchsorted(vocabulary, h).tolist(), key=lambda t: (df[t], t))
                    for item, h in asked.items()}

    def search(batches: Iterator) -> Iterator:
        import pyarrow as pa

        best = {item: (np.zeros(0, "i8"), np.zeros(0, "i8")) for item in rarest_first}
        for batch in batches:
            for row in batch.to_pylist():
                ids, n = (np.frombuffer(row[c], "i8") for c in ("docs", "lengths"))
                terms, places, counts = (np.frombuffer(row[c], "u4").astype("i8") for c in ("terms", "places", "counts"))
                long = 50 + 50 * n * n_docs // n_terms if n_terms else n
                part = weight[terms] * (1_000_000_000 * counts // (1000 * counts + 20 * long[places]))
                part[ids[places] == _NO_ID] = 0
                here, starts = np.unique(terms, return_index=True)
                lists = {t: (places[a:b], part[a:b]) for t, a, b in zip(
                    here.tolist(), starts.tolist(), [*starts[1:].tolist(), len(terms)])}
                for item, wanted in rarest_first.items():
                    mine = [lists[t] for t in wanted if t in lists]
                    score, doc = best[item]
                    found, new = best_of_slice(mine, len(ids), k, int(score[-1]) if len(score) == k else 0)
                    if len(found):
                        score, doc = np.concatenate([score, new]), np.concatenate([doc, ids[found]])
                        order = np.lexsort((doc, -score))[:k]
                        best[item] = score[order], doc[order]
        items = [item for item, (score, _) in best.items() for _ in range(len(score))]
        score, doc = (np.concatenate([b[i] for b in best.values()] or [np.zeros(0, "i8")]) for i in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(items, pa.int64()), pa.array(doc), pa.array(score)],
                                         ["item_id", "doc_id", "score"])

    return index.mapInArrow(search, "item_id long, doc_id long, score long")
