"""Near-duplicate embeddings by quantised tile products.

Equal vectors are first merged into one with a count. The rest are dealt
into blocks, and every pair of blocks meets in one task, so all pairs are
compared. A task rounds unit vectors to 8-bit codes and keeps the exact
length of each rounding error. The product of two codes then bounds the
cosine from above, and only pairs whose bound reaches the threshold are
computed again in double precision. A task returns counts and one link per
vector, never its pairs, so a large group of near copies stays small.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nftlake.llm.components import component_ids, merge_labels
from nftlake.llm.storage import written


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes, their scale, the length of the coded vector and the length of its error, per row."""
    scale = np.abs(unit).max(1) / 127
    codes = np.rint(unit / scale[:, None]).astype(np.int8)
    coded = codes * scale[:, None]
    return codes, scale, np.linalg.norm(coded, axis=1), np.linalg.norm(unit - coded, axis=1)


def linked_pairs(left: np.ndarray, right: np.ndarray, threshold: float, tile: int = 1024):
    """Yields index arrays of all pairs of unit rows whose cosine reaches ``threshold``."""
    (cl, sl, nl, el), (cr, sr, _, er) = quantise(left), quantise(right)
    for i in range(0, len(left), tile):
        a = cl[i:i + tile].astype("f4")
        for j in range(0, len(right), tile):
            # cos = code.code + code.error + error.unit: the last two are at most |code||error| and |error|.
            bound = (a @ cr[j:j + tile].astype("f4").T) * (sl[i:i + tile, None] * sr[None, j:j + tile])
            bound += nl[i:i + tile, None] * er[None, j:j + tile] + el[i:i + tile, None]
            x, y = np.nonzero(bound >= threshold - 1e-5)
            for k in range(0, len(x), 100_000):
                p, q = x[k:k + 100_000] + i, y[k:k + 100_000] + j
                sure = np.einsum("ij,ij->i", left[p], right[q]) >= threshold
                yield p[sure], q[sure]


def _usable(v: Column) -> Column:
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(v, lambda x: x != 0), F.lit(False))


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.9, block_rows: int = 16_384) -> DataFrame:
    """Links between (vec_id, embedding) rows with cosine of at least ``threshold``.

    Returns vec_id, n_links (other rows linked directly), component_id (the
    smallest vec_id reachable) and kept (whether it is that one). Vectors
    that are NULL, empty, zero or hold NULL or non-finite components link
    with nothing; vectors of different lengths never link. Rows that repeat
    a vec_id are vectors with links of their own, but share a component.
    Other columns are ignored.
    """
    v = F.col("embedding").cast("array<double>")
    rows = vectors.select("vec_id", v.alias("embedding")).withColumn("usable", _usable(F.col("embedding")))
    # Two 64-bit hashes with different seeds identify equal vectors.
    keys = [F.when(F.col("usable"), F.xxhash64(F.lit(seed), F.size("embedding"), "embedding")).alias(f"key{seed}")
            for seed in (0, 1)]
    rows = rows.select("*", *keys)
    groups = written(rows.where("usable").groupBy("key0", "key1").agg(
        F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies"), F.any_value("embedding").alias("embedding")),
        "vectors")
    blocks = max(8, -(-groups.count() // block_rows))
    own = F.pmod("key0", F.lit(blocks)).cast("int")
    dealt = groups.select("key0", "key1", "first", "copies", "embedding", F.size("embedding").alias("dims"), own.alias("own"),
                          F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other"))
    dealt = dealt.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        vectors = np.stack(part["embedding"].to_numpy()).astype("f8")
        vectors /= np.abs(vectors).max(1)[:, None]
        vectors /= np.linalg.norm(vectors, axis=1)[:, None]
        copies = part["copies"].to_numpy()
        low, high = part["low"].iloc[0], part["high"].iloc[0]
        left = np.flatnonzero(part["own"] == low)
        right = left if low == high else np.flatnonzero(part["own"] == high)
        found, label = np.zeros(len(part), "i8"), np.arange(len(part))
        for a, b in linked_pairs(vectors[left], vectors[right], threshold):
            a, b = left[a], right[b]
            apart = a != b
            a, b = a[apart], b[apart]
            np.add.at(found, a, copies[b])
            if low != high:
                np.add.at(found, b, copies[a])
            label = merge_labels(label, a, b)
        some = found > 0
        first = part["first"].to_numpy()
        return pd.DataFrame({"key0": part["key0"][some], "key1": part["key1"][some], "a": first[some], "b": first[label][some],
                             "n": found[some]})

    links = written(dealt.groupBy("dims", "low", "high").applyInPandas(
        compare, "key0 long, key1 long, a long, b long, n long"), "links")
    components = component_ids(links.select("a", "b"))
    counts = links.groupBy("key0", "key1").agg(F.sum("n").alias("n"))
    known = groups.select("key0", "key1", "first", "copies").join(
        counts, ["key0", "key1"], "left").join(components, F.col("first") == F.col("node"), "left").select(
        "key0", "key1", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
        F.coalesce("component", "first").alias("component_id"))
    return rows.select("vec_id", "key0", "key1").join(known, ["key0", "key1"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        F.coalesce("component_id", "vec_id").cast("long").alias("component_id"),
        (F.col("vec_id") == F.coalesce("component_id", "vec_id")).alias("kept"))
