"""Activity over time and participation per collection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nftlake.functions.time import utc_month_start
from nftlake.functions.wei import ZERO_ADDRESS, to_wei, total_or_zero
from nftlake.operators.ranking import extremes, top_k_per_group


def _seller(c: str = "from_address") -> F.Column:
    return F.when(F.col(c) != F.lit(ZERO_ADDRESS), F.col(c))


def collection_participants(transfers: DataFrame) -> DataFrame:
    """Distinct buyers and sellers (mint address excluded) per collection."""
    return transfers.groupBy("nft_address").agg(
        F.count_distinct("to_address").alias("buyers"),
        F.count_distinct(_seller()).alias("sellers"),
    )


def participants_per_month(transfers: DataFrame) -> DataFrame:
    """Distinct buyers and sellers per collection and UTC month."""
    t = transfers.where(F.col("block_timestamp").isNotNull()).withColumn("month", utc_month_start("block_timestamp"))
    return t.groupBy("nft_address", "month").agg(
        F.count_distinct("to_address").alias("buyers"),
        F.count_distinct(_seller()).alias("sellers"),
    )


def monthly_collection_stats(transfers: DataFrame) -> DataFrame:
    """Per collection and UTC month: transfers, paid transfers, volume, mean paid price, buyers."""
    t = transfers.where(F.col("block_timestamp").isNotNull()).select(
        "nft_address", utc_month_start("block_timestamp").alias("month"), "to_address",
        to_wei("value").alias("wei"))
    paid = F.when(F.col("wei") > 0, F.col("wei"))
    g = t.groupBy("nft_address", "month").agg(
        F.count(F.lit(1)).alias("transfers"),
        F.count(paid).alias("paid"),
        total_or_zero(paid).alias("volume"),
        F.try_avg(paid).cast("decimal(38,4)").alias("avg_paid"),
        F.count_distinct("to_address").alias("buyers"),
    )
    return g.select("nft_address", "month", "transfers", "paid", "volume", "avg_paid", "buyers")


def top_tokens_per_month(transfers: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most transferred tokens of each UTC month."""
    t = transfers.where(F.col("block_timestamp").isNotNull() & F.col("nft_address").isNotNull()
                        & F.col("token_id").isNotNull())
    c = t.groupBy(utc_month_start("block_timestamp").alias("month"), "nft_address", "token_id").agg(
        F.count(F.lit(1)).alias("count"))
    top = top_k_per_group(c, ["month"], [F.col("count").desc(), F.col("nft_address").asc(), F.col("token_id").asc()],
                          k, salt_of=F.struct("nft_address", "token_id"))
    return top.select("month", "rank", "nft_address", "token_id", "count")


def collection_transfer_counts(transfers: DataFrame) -> DataFrame:
    """Transfers per collection address (NULL its own group)."""
    return transfers.groupBy("nft_address").agg(F.count(F.lit(1)).alias("count"))


def token_transfer_counts(transfers: DataFrame) -> DataFrame:
    """Transfers per token (NULLs their own groups)."""
    return transfers.groupBy("nft_address", "token_id").agg(F.count(F.lit(1)).alias("count"))


def trade_trends(transfers: DataFrame) -> DataFrame:
    """Each token's transfer count beside its collection's.

    The collection count is summed from the token counts (a law of the
    result), so transfers are scanned and shuffled once.
    """
    tokens = token_transfer_counts(transfers).alias("t")
    coll = tokens.groupBy("nft_address").agg(F.sum("count").cast("bigint").alias("collection_count")).alias("c")
    j = tokens.join(coll, F.col("t.nft_address").eqNullSafe(F.col("c.nft_address")), "inner")
    return j.select(F.col("t.nft_address").alias("nft_address"), "token_id", F.col("t.count").alias("token_count"),
                    "collection_count")


def traded_extremes(transfers: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most and ``k`` least transferred collections."""
    c = transfers.where(F.col("nft_address").isNotNull()).groupBy("nft_address").agg(
        F.count(F.lit(1)).alias("count"))
    e = extremes(c, "count", ["nft_address"], k, "most", "least")
    return e.select("side", "position", "nft_address", "count")


def minter_profit_loss(changes: DataFrame, tokens: DataFrame) -> DataFrame:
    """Per minter: summed first-to-last change of its tokens, labelled gain, loss or flat."""
    c = changes.where(F.col("difference").isNotNull()).select(
        F.lower("nft_address").alias("token_address"), "token_id", "difference")
    t = tokens.select("token_address", "token_id", "minter_address")
    j = t.join(c, ["token_address", "token_id"], "inner")
    g = j.groupBy("minter_address").agg(
        F.count(F.lit(1)).alias("tokens"),
        F.try_sum("difference").cast("decimal(38,0)").alias("total"),
    )
    outcome = F.when(F.col("total") > 0, "gain").when(F.col("total") < 0, "loss").otherwise("flat")
    return g.select("minter_address", "tokens", "total", outcome.alias("outcome"))
