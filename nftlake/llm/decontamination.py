"""Finding benchmark items in training documents, reworded ones included.

Items and document windows are TF-IDF vectors over hashed words. A
randomised singular value decomposition of the items, worked out by tasks,
gives a latent space in which windows are compared with items by cosine.
Candidates are then read word by word: the longest common subsequence with
the item must be long, and for reworded text the answer, by default the
last quarter of the item, must appear too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nftlake.llm.encoding import in_slices
from nftlake.llm.words import mix, word_hashes

FEATURES = 1 << 18
RANK = 256
# Items searched for in one pass over the documents; more items take more passes.
ITEMS = 5_000
WINDOW, STEP = 32, 8


def word_weights(docs: DataFrame) -> tuple[np.ndarray, float]:
    """The inverse frequency of every hashed word in all of ``docs``, an array of fixed size, and the logarithm of all words."""

    def count(batches: Iterator) -> Iterator:
        import pyarrow as pa

        seen = np.zeros(FEATURES, "i8")
        for batch in batches:
            for part in in_slices(batch):
                words, _ = word_hashes(part.column("text").cast(pa.binary()).to_pylist())
                seen += np.bincount(words % np.uint64(FEATURES), minlength=FEATURES)
        parts = [(i, seen[i:i + 4096].tobytes()) for i in range(0, FEATURES, 4096)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*parts, strict=True)], ["start", "seen"])

    def add(part: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(x, "i8") for x in part["seen"])
        return pd.DataFrame({"start": part["start"][:1], "seen": [total.tobytes()]})

    seen = np.zeros(FEATURES)
    for r in docs.select(F.col("text").cast("string").alias("text")).mapInArrow(
            count, "start long, seen binary").groupBy("start").applyInPandas(add, "start long, seen binary").collect():
        seen[r.start:r.start + 4096] = np.frombuffer(r.seen, "i8")
    return np.log((seen.sum() + 2) / (seen + 1)).astype("f4"), float(np.log(seen.sum() + 2))


def _item_features(text: bytes, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    words, _ = word_hashes([text])
    column, times = np.unique(words % np.uint64(FEATURES), return_counts=True)
    value = times * weights[column]
    return column, value / max(float(np.linalg.norm(value)), 1e-9)


def latent_space(items: DataFrame, weights: np.ndarray, rank: int = RANK) -> tuple[np.ndarray, np.ndarray]:
    """Randomised SVD of the items' TF-IDF matrix: used features, and their places in the latent space."""
    size = rank + 8

    def project(parts: Iterator) -> Iterator:
        for part in parts:
            rows = []
            for text in part["text"]:
                column, value = _item_features(text.encode(), weights)
                # The random matrix is a hash of row and column, so no task has to hold it.
                sign = mix(column[:, None] * np.uint64(size) + np.arange(size, dtype="u8")) >> np.uint64(63)
                rows.append((value @ (sign.astype("f8") * 2 - 1)).tobytes())
            yield pd.DataFrame({"item": part["item"], "row": rows})

    found = items.mapInPandas(project, "item long, row binary").collect()  # at most ITEMS short rows
    basis, _ = np.linalg.qr(np.stack([np.frombuffer(r.row) for r in found]))
    place = {r.item: basis[i] for i, r in enumerate(found)}

    def spread(parts: Iterator) -> Iterator:
        for part in parts:
            total: dict[int, np.ndarray] = {}
            for item, text in zip(part["item"], part["text"], strict=True):
                for column, value in zip(*_item_features(text.encode(), weights), strict=True):
                    total[int(column)] = total.get(int(column), 0) + value * place[item]
            yield pd.DataFrame({"feature": list(total), "row": [v.tobytes() for v in total.values()]})

    def add(part: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"feature": part["feature"][:1], "row": [sum(map(np.frombuffer, part["row"])).tobytes()]})

    rows = items.mapInPandas(spread, "feature long, row binary").groupBy("feature").applyInPandas(
        add, "feature long, row binary").collect()  # at most FEATURES rows
    used = np.array([r.feature for r in rows])
    small = np.stack([np.frombuffer(r.row) for r in rows])
    values, turn = np.linalg.eigh(small.T @ small)
    keep = [i for i in np.argsort(-values)[:rank] if values[i] > 1e-9]
    return used, (small @ (turn[:, keep] / np.sqrt(values[keep]))).astype("f4")


def common_subsequence(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, by bit-parallel dynamic programming."""
    places: dict[int, int] = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    full = state = (1 << len(a)) - 1
    for x in b:
        match = state & places.get(x, 0)
        state = (state + match | state - match) & full
    return len(a) - state.bit_count()


def _passages(text: list[int], n: int) -> list[list[int]]:
    """The parts of a span that are compared with an item of ``n`` words: twice its length, or all of it for long items."""
    if 2 * n >= min(len(text), WINDOW):
        return [text]
    return [text[i:i + 2 * n] for i in range(0, len(text) - n, max(1, n // 2))]


def _closest(item: list[int], span: list[int], least: float) -> tuple[int, list[int]]:
    """The first passage of the span that has most of the item's words in order, and how many; none below ``least`` of them.

    Passages that hold too few of the words in any order are not read word by word.
    """
    common, text = 0, []
    for part in _passages(span, len(item)):
        held = sum(map(set(part).__contains__, item))
        if held > common and held / len(item) >= least and (n := common_subsequence(item, part)) > common:
            common, text = n, part
    return common, text


def _holds(text: list[int], item: list[int]) -> bool:
    """Whether the item's words stand in the text one after another."""
    return any(text[i:i + len(item)] == item for i, x in enumerate(text) if x == item[0])


def find_items(docs: DataFrame, benchmark: DataFrame, cosine: float = 0.45, reworded: float = 0.5,
               copied: float = 0.6) -> DataFrame:
    """The benchmark items (item_id, text and optionally answer) that documents (doc_id, text) hold.

    Returns doc_id, item_id, cosine and common, the share of the item's
    words that one passage of the document, about three times as long as the
    item at most, has in order. A pair counts from a share of
    ``copied``, or of ``reworded`` if most words of the answer are there too,
    and never if the words present carry less than ``reworded`` of the item's
    weight. An item with changed or missing words must also have enough rare
    ones in common to be no matter of chance in a corpus of this size; a short
    item of frequent words therefore counts only where it stands word for word.
    Items without words and NULL texts match nothing; repeated rows give
    repeated matches. Other columns are ignored.
    """
    spark = docs.sparkSession
    answer = F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit(None).cast("string")
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"),
                             answer.alias("answer")).where(r"text rlike '\\S'")
    weights, chance, out = None, 0.0, None
    rows = items.toLocalIterator()
    while block := [r for _, r in zip(range(ITEMS), rows, strict=False)]:
        if weights is None:
            weights, chance = word_weights(docs)
        found = _find_block(docs, block, weights, latent_space(spark.createDataFrame(
            [(i, r.text) for i, r in enumerate(block)], "item long, text string"), weights), chance, cosine, reworded, copied)
        out = found if out is None else out.unionByName(found)
    return out if out is not None else spark.createDataFrame([], "doc_id long, item_id long, cosine double, common double")


def _find_block(docs, block, weights, space, chance, cosine, reworded, copied) -> DataFrame:
    used, rows = space
    words = [word_hashes([r.text.encode()])[0] for r in block]
    answers = [word_hashes([r.answer.encode()])[0] if r.answer else w[-max(1, len(w) // 4):]
               for r, w in zip(block, words, strict=True)]
    # What each word of an item is worth: chance matches are made of frequent words.
    worth = [dict(zip(w.tolist(), weights[w % np.uint64(FEATURES)].tolist(), strict=True)) for w in words]
    whole_worth = [sum(w.values()) for w in worth]
    # Twice n words hold under 4 ** n subsequences; each could begin at any word of the corpus, for any item.
    no_chance = [chance + np.log(len(words)) + len(w) * np.log(4) for w in words]
    ids, words, answers = [r.item_id for r in block], [w.tolist() for w in words], [set(a.tolist()) for a in answers]

    def search(batches: Iterator) -> Iterator:
        import pyarrow as pa

        number = np.full(FEATURES, -1)
        number[used] = np.arange(len(used))
        # The last row is for words that no item has.
        weighted = np.concatenate([weights[used][:, None] * rows, np.zeros((1, rows.shape[1]), "f4")])
        latent = np.zeros((len(words), rows.shape[1]), "f4")
        for i, w in enumerate(words):
            f = np.array(w, "u8") % np.uint64(FEATURES)
            latent[i] = weights[f] @ rows[number[f]]
        latent /= np.maximum(np.linalg.norm(latent, axis=1), 1e-9)[:, None]
        for batch in batches:
            for part in in_slices(batch):
                all_words, bounds = word_hashes(part.column("text").cast(pa.binary()).to_pylist())
                if not len(all_words):
                    continue
                feature = all_words % np.uint64(FEATURES)
                power = weights[feature].astype("f8") ** 2
                total = np.concatenate([[0], np.cumsum(power)])
                known = np.concatenate([[0], np.cumsum(power * (number[feature] >= 0))])
                # Windows never cross documents; one with little weight on words of the items cannot match.
                starts = np.concatenate([np.arange(a, max(a + 1, b - WINDOW + STEP), STEP) for a, b in
                                         zip(bounds[:-1], bounds[1:], strict=True) if b > a])
                doc = np.searchsorted(bounds, starts, "right") - 1
                ends = np.minimum(starts + WINDOW, bounds[doc + 1])
                likely = known[ends] - known[starts] >= 0.15 * (total[ends] - total[starts])
                starts, ends, doc = starts[likely], ends[likely], doc[likely]
                # Windows overlap, so each stretch of STEP words is projected once and windows add up their stretches.
                first = -(-np.diff(bounds) // STEP)
                first = np.concatenate([[0], np.cumsum(first)])
                opening = first[doc] + (starts - bounds[doc]) // STEP
                last = np.minimum(opening + WINDOW // STEP, first[doc + 1])
                spans: dict[tuple[int, int], list] = {}
                for at in range(0, len(starts), 2_000):
                    s, e = starts[at:at + 2_000], ends[at:at + 2_000]
                    a, b = opening[at:at + 2_000], last[at:at + 2_000]
                    stretch = np.unique(np.minimum(a[:, None] + np.arange(WINDOW // STEP), b[:, None] - 1))
                    of = np.searchsorted(first, stretch, "right") - 1
                    place = (bounds[of] + (stretch - first[of]) * STEP)[:, None] + np.arange(STEP)
                    inside = place < bounds[of + 1][:, None]
                    column = np.where(inside, number[feature[np.minimum(place, len(feature) - 1)]], -1)
                    # Words of items come first, so that rounding does not depend on the words between them.
                    column = np.take_along_axis(column, np.argsort(column < 0, axis=1, kind="stable"), 1)
                    flat = np.zeros((len(stretch) + 1, rows.shape[1]), "f4")
                    for k in range(1, STEP):
                        flat[:-1] += weighted[column[:, k]]
                    flat[:-1] += weighted[column[:, 0]]
                    z = np.zeros((len(s), rows.shape[1]), "f4")
                    for k in range(WINDOW // STEP):
                        z += flat[np.where(a + k < b, np.searchsorted(stretch, a + k), len(stretch))]
                    z /= np.maximum(np.linalg.norm(z, axis=1), 1e-9)[:, None]
                    near = z @ latent.T
                    for i, j in zip(*np.nonzero(near >= cosine), strict=True):
                        # Windows that meet are read together up to the item's length: in a long enough text the
                        # words of almost any item occur in order.
                        own = spans.setdefault((int(doc[at + i]), int(j)), [])
                        if own and s[i] <= own[-1][1] and e[i] - own[-1][0] <= len(words[j]):
                            own[-1][1:] = e[i], max(own[-1][2], float(near[i, j]))
                        else:
                            own.append([s[i], e[i], float(near[i, j])])
                best: dict[tuple[int, int], tuple[float, float]] = {}
                for d, j, s, e, near in ((*pair, *span) for pair, own in spans.items() for span in own):
                    n = len(words[j])
                    span = all_words[max(bounds[d], s - n):min(bounds[d + 1], e + n)].tolist()
                    # No passage has more of the item's weight than the whole span.
                    shared = sum(worth[j][w] for w in worth[j].keys() & set(span))
                    if shared < reworded * whole_worth[j] or shared < no_chance[j] and not _holds(span, words[j]):
                        continue
                    common, text = _closest(words[j], span, min(copied, reworded))
                    present = worth[j].keys() & set(text)
                    shared = sum(worth[j][w] for w in present)
                    if not common or shared < reworded * whole_worth[j]:
                        continue
                    if shared * min(1.0, common / len(present)) < no_chance[j] and not _holds(span, words[j]):
                        continue
                    common /= n
                    if common >= copied or common >= reworded and 2 * len(answers[j].intersection(text)) > len(answers[j]):
                        best[d, j] = max(best.get((d, j), (0.0, 0.0)), (common, near))
                if best:
                    keys = part.column("doc_id").to_pylist()
                    out = [(keys[d], ids[j], near, common) for (d, j), (common, near) in best.items()]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*out, strict=True), [pa.int64()] * 2 + [pa.float64()] * 2,
                                                        strict=True)], ["doc_id", "item_id", "cosine", "common"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        search, "doc_id long, item_id long, cosine double, common double")
