"""Collection prices from transfer values.

Prices are aggregated per collection address first and joined to the
(small) collection labels afterwards, so the join touches one row per
collection instead of every transfer. An address with two labels yields one
row per label, each with the address's statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nftlake.functions.wei import to_wei


def transfers_with_collection(transfers: DataFrame, info: DataFrame) -> DataFrame:
    """Every transfer joined to each label of its collection; unknown collections drop out."""
    t = transfers.select("nft_address", "transaction_hash", "log_index", "token_id", "value")
    labels = info.select("nft_address", F.col("name").alias("collection_name"),
                         F.col("symbol").alias("collection_symbol"))
    j = t.join(labels, "nft_address", "inner")
    return j.select(
        F.col("nft_address").alias("collection_address"), "transaction_hash", "log_index", "token_id", "value",
        "collection_name", "collection_symbol", to_wei("value").alias("collection_value"),
    )


def address_price_stats(transfers: DataFrame) -> DataFrame:
    """Per address: transfers, mean wei (4 places, half up) and population variance."""
    t = transfers.select("nft_address", to_wei("value").alias("wei"))
    return t.groupBy("nft_address").agg(
        F.count(F.lit(1)).alias("transfers"),
        F.try_avg("wei").cast("decimal(38,4)").alias("avg_price"),
        F.var_pop(F.col("wei").cast("double")).alias("variance"),
    )


def collection_price_stats(transfers: DataFrame, info: DataFrame) -> DataFrame:
    """Per collection label with transfers: average, mean (the same number) and variance of wei."""
    stats = address_price_stats(transfers)
    j = stats.join(info.select("nft_address", "name", "symbol"), "nft_address", "inner")
    return j.select(
        F.col("nft_address").alias("collection_address"),
        F.col("name").alias("collection_name"),
        F.col("symbol").alias("collection_symbol"),
        "avg_price",
        F.col("avg_price").alias("mean_price"),
        "variance",
    )
