"""Wallet-level counts and volumes.

A transfer's buyer is ``to_address`` and its seller ``from_address``. Views
that need both sides of a wallet (overview, net flow) unpivot each transfer
into a buyer row and a seller row and aggregate once per wallet, instead of
aggregating twice and joining; busy wallets are collapsed by the map-side
partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nftlake.functions.alias import trader_alias
from nftlake.functions.wei import ZERO_ADDRESS, to_wei, total_or_zero, wei_to_ether
from nftlake.operators.ranking import number_rows


def trade_parties(transfers: DataFrame) -> DataFrame:
    """``buyer_address`` and ``seller_address`` of every transfer."""
    return transfers.select(F.col("to_address").alias("buyer_address"), F.col("from_address").alias("seller_address"))


def wallet_trade_counts(transfers: DataFrame, side: str) -> DataFrame:
    """Transfers per buying (``side='buyer'``) or selling wallet; NULL is its own group."""
    col = "to_address" if side == "buyer" else "from_address"
    return transfers.groupBy(F.col(col).alias("address")).agg(F.count(F.lit(1)).alias("count"))


def top_traders(transfers: DataFrame) -> DataFrame:
    """Transfer counts of buying and selling wallets with their display alias."""
    buyers = wallet_trade_counts(transfers, "buyer").withColumn("role", F.lit("buyer"))
    sellers = wallet_trade_counts(transfers, "seller").withColumn("role", F.lit("seller"))
    both = buyers.unionByName(sellers)
    return both.select("role", "address", "count", trader_alias("address").alias("alias"))


def wallet_volume(transfers: DataFrame, side: str) -> DataFrame:
    """Exact total wei (and ether for display) per buying or selling wallet."""
    col, out = ("to_address", "buyer_address") if side == "buyer" else ("from_address", "seller_address")
    g = transfers.groupBy(F.col(col).alias(out)).agg(F.try_sum(to_wei("value")).alias("total_value"))
    return g.select(out, F.col("total_value").cast("decimal(38,0)").alias("total_value"),
                    wei_to_ether("total_value").alias("total_ether"))


def _sides(transfers: DataFrame) -> DataFrame:
    """Each transfer as a buyer row and a seller row: (address, is_buy, wei)."""
    t = transfers.select("from_address", "to_address", to_wei("value").alias("wei"))
    return t.select(
        F.explode(F.array(
            F.struct(F.col("to_address").alias("address"), F.lit(True).alias("is_buy"), F.col("wei")),
            F.struct(F.col("from_address").alias("address"), F.lit(False).alias("is_buy"), F.col("wei")),
        )).alias("s")
    ).select("s.*").where(F.col("address").isNotNull())


def wallet_overview(transfers: DataFrame) -> DataFrame:
    """Per wallet: purchases, wei bought and wei sold; absent sides are 0."""
    s = _sides(transfers)
    g = s.groupBy("address").agg(
        F.count(F.when(F.col("is_buy"), F.lit(1))).alias("buy_count"),
        total_or_zero(F.when(F.col("is_buy"), F.col("wei"))).alias("bought_value"),
        total_or_zero(F.when(~F.col("is_buy"), F.col("wei"))).alias("sold_value"),
    )
    return g.select("address", "buy_count", "bought_value", "sold_value")


def wallet_net_flow(transfers: DataFrame) -> DataFrame:
    """Per wallet (mint address excluded): wei from selling minus wei paid for buying."""
    s = _sides(transfers).where(F.col("address") != F.lit(ZERO_ADDRESS))
    g = s.groupBy("address").agg(
        F.count(F.when(~F.col("is_buy"), F.lit(1))).alias("sales"),
        F.count(F.when(F.col("is_buy"), F.lit(1))).alias("purchases"),
        total_or_zero(F.when(~F.col("is_buy"), F.col("wei"))).alias("sold"),
        total_or_zero(F.when(F.col("is_buy"), F.col("wei"))).alias("bought"),
    )
    return g.withColumn("net", F.try_subtract("sold", "bought").cast("decimal(38,0)"))


def ranked_wallets(transfers: DataFrame, side: str) -> DataFrame:
    """Wallets ranked by transfer count (descending, then address, NULL last), with alias."""
    col, out, measure = (("to_address", "buyer_address", "purchases") if side == "buyer"
                         else ("from_address", "seller_address", "sales"))
    g = transfers.groupBy(F.col(col).alias(out)).agg(F.count(F.lit(1)).alias(measure))
    g = g.withColumn("alias", trader_alias(out))
    ranked = number_rows(g, [F.col(measure).desc(), F.col(out).asc_nulls_last()], name="rank")
    return ranked.select(out, "alias", measure, "rank")


def collection_buyers(transfers: DataFrame) -> DataFrame:
    """Per collection and buyer: purchases and exact wei, ranked within the collection."""
    g = transfers.groupBy("nft_address", F.col("to_address").alias("buyer_address")).agg(
        F.count(F.lit(1)).alias("purchases"),
        F.try_sum(to_wei("value")).cast("decimal(38,0)").alias("total_value"),
    )
    ranked = number_rows(g, [F.col("purchases").desc(), F.col("buyer_address").asc_nulls_last()],
                         within=["nft_address"], name="rank")
    return ranked.select("nft_address", "buyer_address", "purchases", "total_value", "rank")


def collection_sellers(transfers: DataFrame) -> DataFrame:
    """Per collection and seller: sales and exact wei sold."""
    return transfers.groupBy("nft_address", F.col("from_address").alias("seller_address")).agg(
        F.count(F.lit(1)).alias("sales"),
        F.try_sum(to_wei("value")).cast("decimal(38,0)").alias("total_value"),
    )
