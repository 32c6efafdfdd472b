"""Yearly statements of what wallets hold, buy and sell, at cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nftlake.functions.time import utc_day
from nftlake.functions.wei import ZERO_ADDRESS, to_wei, total_or_zero, wei_difference
from nftlake.operators.documents import least_document
from nftlake.operators.holdings import TOKEN
from nftlake.operators.ranking import following


def holdings_at_cost(transfers: DataFrame) -> DataFrame:
    """Each stay of a token with a wallet: years in which it began and ended, cost and proceeds in wei.

    A token's next transfer ends the stay, whoever sends it. Stays that go on have no end and no proceeds.
    """
    events = least_document(
        transfers.where("block_timestamp is not null").withColumn("wei", F.coalesce(to_wei("value"), F.lit(0))),
        [*TOKEN, "transaction_hash", "log_index"],
        ["block_timestamp", "block_number", "transaction_index", "to_address", "wei"])
    order = [F.col(c).asc_nulls_first() for c in
             ("block_timestamp", "block_number", "transaction_index", "log_index", "transaction_hash")]
    held = following(events, TOKEN, order, ["block_timestamp", "wei"])
    return held.where(F.col("to_address") != ZERO_ADDRESS).select(
        F.col("to_address").alias("wallet"), F.year(utc_day("block_timestamp")).alias("began"),
        F.year(utc_day("next1_block_timestamp")).alias("ended"), F.col("wei").alias("cost"),
        F.col("next1_wei").alias("proceeds"))


def wallet_annual_statement(transfers: DataFrame) -> DataFrame:
    """Per wallet and UTC year: cost of tokens held at its start, bought, sold and held at its end, proceeds and gain.

    Years in which a wallet only holds tokens have a row too, up to the year
    of the last transfer. Amounts are exact wei; one over 38 digits is NULL.
    """
    last = transfers.agg(F.max(F.year(utc_day("block_timestamp")))).first()[0]
    held = holdings_at_cost(transfers)
    nothing = F.lit(0).cast("decimal(38,0)")
    began = F.struct(F.col("began").alias("year"), F.lit(1).alias("opened"), F.col("cost").alias("bought"),
                     nothing.alias("sold_cost"), nothing.alias("proceeds"))
    ended = F.struct(F.col("ended").alias("year"), F.lit(-1).alias("opened"), nothing.alias("bought"),
                     F.col("cost").alias("sold_cost"), F.col("proceeds").alias("proceeds"))
    amounts = ["bought", "sold_cost", "proceeds"]
    active = held.select("wallet", F.inline(F.array(began, ended))).where("year is not null").groupBy(
        "wallet", "year").agg(F.sum("opened").alias("opened"), *[total_or_zero(F.col(c)).alias(c) for c in amounts])
    # A wallet has at most one row a year by now.
    years = Window.partitionBy("wallet").orderBy("year")
    active = active.select(
        "*", F.sum("opened").over(years).alias("open"),
        wei_difference(F.try_sum("bought").over(years), F.try_sum("sold_cost").over(years)).alias("closing_cost"),
        F.coalesce(F.lead("year").over(years), F.lit(last) + 1).alias("next_year"))
    # Years without a purchase or sale repeat what was held before them.
    until = F.when(F.col("open") > 0, F.col("next_year") - 1).otherwise(F.col("year"))
    every = active.select("wallet", F.col("year").alias("active_year"), *amounts, "closing_cost",
                          F.explode(F.sequence("year", until)).alias("year"))
    quiet = F.col("year") > F.col("active_year")
    every = every.select("wallet", "year", *[F.when(quiet, nothing).otherwise(F.col(c)).alias(c) for c in amounts],
                         "closing_cost")
    opening = wei_difference(F.try_add("closing_cost", "sold_cost"), "bought")
    return every.select("wallet", "year", opening.alias("opening_cost"), "bought", "sold_cost", "proceeds",
                        wei_difference("proceeds", "sold_cost").alias("gain"), "closing_cost")
