"""Collections that share buyers, and what to recommend to a buyer.

The buyers that two collections share are counted as a blocked product of
the collection-by-buyer matrix with its transpose. Collections are dealt into
tiles. For each pair of tiles, the purchases of buyers that occur in both are
read buyer by buyer and counted in a small dense matrix, so neither a list of
pairs per buyer nor one of all pairs of collections is ever made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nftlake.functions.wei import ZERO_ADDRESS
from nftlake.operators.ranking import number_rows, top_k_per_group
from nftlake.sources.locations import checkpoint_root

# Collections of one tile at most, and the purchases that a tile should hold.
TILE = 1_000
TASK_ROWS = 2_000_000
# Collections whose similarities are worked out at once.
ROWS = 50


def count_shared(shared: np.ndarray, collection: np.ndarray, buyer: np.ndarray) -> None:
    """Adds to ``shared[a, b]`` the buyers of both a and b, a < b, from distinct entries in order of buyer and collection."""
    first, step = np.arange(len(buyer)), 1
    while len(first):
        # Entries whose buyer has bought ``step`` more collections after this one.
        first = first[first + step < len(buyer)]
        first = first[buyer[first] == buyer[first + step]]
        np.add.at(shared, (collection[first], collection[first + step]), 1)
        step += 1


def most_similar(shared: np.ndarray, own: np.ndarray, other: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``k`` highest Jaccard similarities of each row above 0, the first columns of equal ones."""
    column = np.zeros((len(own), min(k, len(other))), "i8")
    for at in range(0, len(own), ROWS):  # a few rows at a time, as their similarities take more room than the counts
        some = shared[at:at + ROWS]
        jaccard = some / np.maximum(own[at:at + ROWS, None] + other - some, 1)
        column[at:at + ROWS] = np.argsort(-jaccard, axis=1, kind="stable")[:, :k]
    row = np.repeat(np.arange(len(own)), column.shape[1])
    found = shared[row, column.ravel()] > 0
    return row[found], column.ravel()[found]


def tile_entries(entries: DataFrame, size: int) -> DataFrame:
    """Sends each entry (number, buyer) to the pairs of tiles in which its buyer has bought something else."""
    entries = entries.withColumn("own", F.floor(F.col("number") / size))
    tiles = entries.groupBy("buyer", F.col("own").alias("other")).agg(F.count(F.lit(1)).alias("here"))
    return entries.join(tiles, "buyer").where("own <> other or here > 1").withColumn(
        "low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")).drop("own", "other", "here")


def closest_in_tiles(batches: Iterator[pd.DataFrame], size: int, k: int) -> Iterator[pd.DataFrame]:
    """The ``k`` most similar collections of each one within each pair of tiles.

    Takes entries (low, high, number, buyer, buyers) in order of tiles, buyer
    and number, and holds one batch and the last buyer's entries at a time.
    """
    tiles, rest = None, None
    shared, buyers = np.zeros((2 * size, 2 * size), "i4"), np.zeros(2 * size, "i8")

    def count(rows: pd.DataFrame) -> None:
        number = rows["number"].to_numpy()
        place = number - np.where(number // size == tiles[0], tiles[0] * size, (tiles[1] - 1) * size)
        buyers[place] = rows["buyers"]
        count_shared(shared, place, rows["buyer"].to_numpy())

    def closest() -> pd.DataFrame:
        count(rest)
        low, high = (t * size + 1 for t in tiles)
        if low == high:
            inner = shared[:size, :size]
            a, b = most_similar(inner + inner.T, buyers[:size], buyers[:size], k)
            found = pd.DataFrame({"a": a + low, "b": b + low, "shared": inner[a, b] + inner[b, a]})
        else:
            across = shared[:size, size:]
            a, b = most_similar(across, buyers[:size], buyers[size:], k)
            d, c = most_similar(across.T, buyers[size:], buyers[:size], k)
            found = pd.DataFrame({"a": np.append(a + low, d + high), "b": np.append(b + high, c + low),
                                  "shared": np.append(across[a, b], across[c, d])})
        shared[:], buyers[:] = 0, 0
        return found

    for batch in batches:
        for pair, rows in batch.groupby(["low", "high"]):
            if pair != tiles:
                if tiles is not None:
                    yield closest()
                tiles, rest = pair, rows[:0]
            rows = pd.concat([rest, rows])
            last = (rows["buyer"] == rows["buyer"].iloc[-1]).to_numpy()
            count(rows[~last])
            rest = rows[last]
    if tiles is not None:
        yield closest()


def collection_buyer_overlap(transfers: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` collections whose buyers overlap most with each collection's, by Jaccard similarity."""
    checkpoint_root(transfers.sparkSession)
    bought = transfers.where("nft_address is not null and to_address is not null").select(
        "nft_address", "to_address").distinct()
    sizes = number_rows(bought.groupBy("nft_address").agg(F.count(F.lit(1)).alias("buyers")),
                        [F.col("nft_address")], name="number").checkpoint()
    n, rows = (v or 0 for v in sizes.agg(F.max("number"), F.sum("buyers")).first())
    size = max(1, min(TILE, n * TASK_ROWS // max(1, rows)))
    entries = tile_entries(bought.join(sizes, "nft_address").select(
        (F.col("number") - 1).alias("number"), F.xxhash64("to_address").alias("buyer"), "buyers"), size)
    entries = entries.repartition("low", "high").sortWithinPartitions("low", "high", "buyer", "number")
    near = entries.mapInPandas(lambda batches: closest_in_tiles(batches, size, k), "a long, b long, shared long")
    mine = sizes.select(F.col("number").alias("a"), "nft_address", F.col("buyers").alias("own_buyers"))
    others = sizes.select(F.col("number").alias("b"), F.col("nft_address").alias("neighbour"), "buyers")
    scored = near.join(mine, "a").join(others, "b").select(
        "nft_address", "neighbour", "shared",
        (F.col("shared") / (F.col("own_buyers") + F.col("buyers") - F.col("shared"))).alias("jaccard"))
    ranked = top_k_per_group(scored, ["nft_address"], [F.desc("jaccard"), F.asc("neighbour")], k, F.col("neighbour"))
    return ranked.select("nft_address", "rank", "neighbour", "shared", "jaccard")


def recommend_collections(transfers: DataFrame, k: int = 5, near: int = 20, factors: int = 16) -> DataFrame:
    """Up to ``k`` collections for each buyer that it has not bought yet, best first.

    Tastes are learned by factorising who bought what, more purchases giving
    more confidence. Only collections that share buyers with one the buyer
    has (the ``near`` most similar of each) are scored, so the work follows
    the purchases rather than all pairs. Buyers without such a collection get
    no rows. Mints count as purchases; burns do not.
    """
    checkpoint_root(transfers.sparkSession)
    bought = transfers.where(F.col("nft_address").isNotNull() & F.col("to_address").isNotNull()
                             & (F.col("to_address") != ZERO_ADDRESS))
    counts = bought.groupBy("to_address", "nft_address").agg(F.count(F.lit(1)).alias("purchases"))
    buyers = number_rows(counts.select("to_address").distinct(), [F.col("to_address")], name="buyer").checkpoint()
    items = number_rows(counts.select("nft_address").distinct(), [F.col("nft_address")], name="item").checkpoint()
    known = counts.join(buyers, "to_address").join(items, "nft_address").select(
        F.col("buyer").cast("int").alias("buyer"), F.col("item").cast("int").alias("item"),
        F.log1p("purchases").alias("purchases")).checkpoint()
    if known.isEmpty():
        return transfers.sparkSession.createDataFrame([], "buyer string, rank long, nft_address string, score double")
    model = ALS(rank=factors, maxIter=8, regParam=0.05, alpha=10.0, implicitPrefs=True, seed=7, userCol="buyer",
                itemCol="item", ratingCol="purchases", coldStartStrategy="drop").fit(known)
    similar = collection_buyer_overlap(bought, near)
    similar = similar.join(items, "nft_address").select(F.col("item").cast("int").alias("item"), "neighbour").join(
        items.select(F.col("nft_address").alias("neighbour"), F.col("item").cast("int").alias("other")), "neighbour")
    candidates = known.join(similar, "item").select("buyer", F.col("other").alias("item")).distinct().join(
        known, ["buyer", "item"], "left_anti")
    scored = model.transform(candidates).select("buyer", "item", F.col("prediction").cast("double").alias("score"))
    best = top_k_per_group(scored, ["buyer"], [F.desc("score"), F.asc("item")], k, F.col("item"), salts=1)
    return best.join(buyers, "buyer").join(items, "item").select(
        F.col("to_address").alias("buyer"), "rank", "nft_address", "score")
