"""Ownership over time: current holders, holding periods, resales and cycles.

A token's history is its transfers in chain order. "Next transfer" values
come from ``ranking.following``, which range-partitions histories, so even
a token with a very long history is spread over many tasks; collection
figures are then plain aggregations with map-side partial steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nftlake.functions.wei import ZERO_ADDRESS, to_wei, wei_difference
from nftlake.operators.ranking import following

TOKEN = ["nft_address", "token_id"]
CHAIN = ["block_timestamp", "block_number", "transaction_index", "log_index"]


def current_token_holders(transfers: DataFrame) -> DataFrame:
    """The receiver of each token's last transfer, when it got it, and the token's transfer count."""
    t = transfers.where(F.col("nft_address").isNotNull() & F.col("token_id").isNotNull()
                        & F.col("block_timestamp").isNotNull())
    g = t.groupBy(*TOKEN).agg(F.max(F.struct(*CHAIN, "to_address")).alias("l"), F.count(F.lit(1)).alias("transfers"))
    return g.select(*TOKEN, F.col("l.to_address").alias("holder"), F.col("l.block_timestamp").alias("acquired_at"),
                    "transfers")


def collection_holder_counts(transfers: DataFrame) -> DataFrame:
    """Per collection: tokens, distinct holders, the largest holder and its share of tokens."""
    h = current_token_holders(transfers)
    per_holder = h.where(F.col("holder").isNotNull()).groupBy("nft_address", "holder").agg(
        F.count(F.lit(1)).alias("held"))
    top = per_holder.groupBy("nft_address").agg(
        F.count(F.lit(1)).alias("holders"),
        F.min(F.struct((-F.col("held")).alias("neg"), F.col("holder").alias("holder"))).alias("t"),
    )
    tokens = h.groupBy("nft_address").agg(F.count(F.lit(1)).alias("tokens"))
    j = tokens.join(top, "nft_address", "left")
    return j.select(
        "nft_address", "tokens", F.coalesce("holders", F.lit(0)).cast("bigint").alias("holders"),
        F.col("t.holder").alias("top_holder"),
        (-F.col("t.neg") / F.col("tokens")).cast("double").alias("top_share"),
    )


def token_events(transfers: DataFrame) -> DataFrame:
    """Distinct events of each token with a block time, in chain order (one row per tx and log index)."""
    t = transfers.where(F.col("nft_address").isNotNull() & F.col("token_id").isNotNull()
                        & F.col("block_timestamp").isNotNull())
    t = t.select(*TOKEN, "transaction_hash", *CHAIN, "from_address", "to_address", to_wei("value").alias("wei"))
    one = t.groupBy(*TOKEN, "transaction_hash", F.col("log_index").alias("li")).agg(
        F.min(F.struct(*CHAIN, "from_address", "to_address", "wei")).alias("e"))
    return one.select(*TOKEN, "transaction_hash", *[F.col("e." + c).alias(c) for c in
                                                    CHAIN + ["from_address", "to_address", "wei"]])


def _chain_order() -> list:
    return [*[F.col(c).asc_nulls_first() for c in CHAIN], F.col("transaction_hash").asc_nulls_first()]


def holding_periods(transfers: DataFrame) -> DataFrame:
    """Per collection: completed holding periods (transfer to next transfer), mean and longest in days."""
    e = token_events(transfers)
    nxt = following(e, TOKEN, _chain_order(), ["block_timestamp"], 1).withColumnRenamed(
        "next1_block_timestamp", "next_ts")
    p = nxt.where(F.col("next_ts").isNotNull()).withColumn(
        "days", (F.unix_micros("next_ts") - F.unix_micros("block_timestamp")) / F.lit(86_400_000_000.0))
    return p.groupBy("nft_address").agg(
        F.count(F.lit(1)).alias("periods"),
        F.avg("days").alias("avg_days"),
        F.max("days").alias("max_days"),
    )


def token_flip_profits(transfers: DataFrame) -> DataFrame:
    """Each buy followed by the same wallet's sale of the token, with the wei gained or lost."""
    e = token_events(transfers)
    n = following(e, TOKEN, _chain_order(), ["from_address", "block_timestamp", "wei"], 1).select(
        *TOKEN, "to_address", "block_timestamp", "wei",
        F.col("next1_from_address").alias("next_from"),
        F.col("next1_block_timestamp").alias("next_ts"),
        F.col("next1_wei").alias("next_wei"),
    )
    flips = n.where((F.col("to_address") == F.col("next_from")) & (F.col("to_address") != F.lit(ZERO_ADDRESS)))
    return flips.select(
        *TOKEN, F.col("to_address").alias("wallet"), F.col("block_timestamp").alias("bought_at"),
        F.col("next_ts").alias("sold_at"), F.col("wei").alias("buy_wei"), F.col("next_wei").alias("sell_wei"),
        wei_difference("next_wei", "wei").alias("profit"),
    )


def wash_trade_cycles(transfers: DataFrame, max_hops: int = 3, within_days: int = 30) -> DataFrame:
    """Runs of 2..max_hops consecutive transfers of a token that return it to the first sender.

    Rows equal in transaction, addresses and chain order count once; others of one transaction are steps of a run.
    """
    e = transfers.where(" and ".join(f"{c} is not null" for c in (
        *TOKEN, "block_timestamp", "from_address", "to_address"))).select(
        *TOKEN, *CHAIN, "transaction_hash", "from_address", "to_address").distinct()
    order = [*_chain_order(), F.col("from_address").asc(), F.col("to_address").asc()]
    ahead = following(e, TOKEN, order, ["to_address", "block_timestamp"], max_hops - 1)
    cols = [*TOKEN, "from_address", "block_timestamp"]
    for k in range(1, max_hops):
        cols += [F.col(f"next{k}_to_address").alias(f"to_{k}"), F.col(f"next{k}_block_timestamp").alias(f"ts_{k}")]
    n = ahead.select(*cols)
    limit = F.lit(within_days * 86_400_000_000)
    runs = []
    for k in range(1, max_hops):
        hit = ((F.col("from_address") == F.col(f"to_{k}")) & (F.col("from_address") != F.lit(ZERO_ADDRESS))
               & ((F.unix_micros(f"ts_{k}") - F.unix_micros("block_timestamp")) <= limit))
        runs.append(n.where(hit).select(
            *TOKEN, F.col("from_address").alias("wallet"), F.col("block_timestamp").alias("start_time"),
            F.col(f"ts_{k}").alias("end_time"), F.lit(k + 1).cast("int").alias("hops")))
    out = runs[0]
    for r in runs[1:]:
        out = out.unionByName(r)
    return out


def resale_waiting_curve(transfers: DataFrame) -> DataFrame:
    """Per collection and days since minting: the share of tokens not yet resold (Kaplan-Meier estimate).

    Tokens that were never resold count as waiting until the last transfer of
    the table. There is a row for each number of days after which a token was
    resold; at_risk counts the tokens that waited at least that long.
    """
    t = transfers.where("block_timestamp is not null").select(
        *TOKEN, F.unix_micros("block_timestamp").alias("at"), "from_address", to_wei("value").alias("wei"))
    last = t.agg(F.max("at")).first()[0]
    minted = t.where(F.col("from_address") == ZERO_ADDRESS).groupBy(*TOKEN).agg(F.min("at").alias("minted"))
    # A sale time counts once, so a token that is sold very often is small before the join.
    sales = t.where((F.col("wei") > 0) & (F.col("from_address") != ZERO_ADDRESS)).select(
        *[F.col(c).alias("sold_" + c) for c in TOKEN], F.col("at").alias("sold")).distinct()
    same = [F.col(c).eqNullSafe(F.col("sold_" + c)) for c in TOKEN]
    first = minted.join(sales, [*same, F.col("sold") > F.col("minted")], "left").groupBy(*TOKEN, "minted").agg(
        F.min("sold").alias("sold"))
    wait = F.floor((F.coalesce("sold", F.lit(last)) - F.col("minted")) / F.lit(86_400_000_000)).cast("bigint")
    days = first.groupBy("nft_address", wait.alias("wait_days")).agg(
        F.count(F.lit(1)).alias("tokens"), F.count("sold").alias("resold"))
    # One row per collection and day: short histories however many tokens.
    longest_first = Window.partitionBy("nft_address").orderBy(F.col("wait_days").desc())
    resold = days.withColumn("at_risk", F.sum("tokens").over(longest_first)).where("resold > 0")
    so_far = Window.partitionBy("nft_address").orderBy("wait_days")
    return resold.select("nft_address", "wait_days", "at_risk", "resold",
                         F.product(1 - F.col("resold") / F.col("at_risk")).over(so_far).alias("unsold_share"))
