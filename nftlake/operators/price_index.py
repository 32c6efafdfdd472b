"""A market price index from tokens that were sold more than once.

Average prices move when other tokens are sold. Two sales of one token
compare like with like: their price ratio is the market's change between the
two months. The index takes the monthly levels that fit all ratios best.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nftlake.functions.time import utc_month_start
from nftlake.functions.wei import to_wei
from nftlake.operators.documents import least_document
from nftlake.operators.ranking import following

TOKEN = ["nft_address", "token_id"]


def repeat_sales(transfers: DataFrame) -> DataFrame:
    """Consecutive paid transfers of a token in different UTC months: earlier and later month (seconds), log ratio."""
    paid = transfers.where(F.col("block_timestamp").isNotNull()).select(
        *TOKEN, "transaction_hash", "log_index", "block_timestamp", "block_number", "transaction_index",
        to_wei("value").alias("wei"), "json_data").where("wei > 0")
    sales = least_document(paid, [*TOKEN, "transaction_hash", "log_index"],
                           ["block_timestamp", "block_number", "transaction_index", "wei"])
    order = [F.col(c).asc_nulls_first() for c in
             ("block_timestamp", "block_number", "transaction_index", "log_index", "transaction_hash")]
    pairs = following(sales, TOKEN, order, ["block_timestamp", "wei"]).where("next1_wei is not null")
    month = lambda c: F.unix_seconds(utc_month_start(c))
    return pairs.select(
        month("block_timestamp").alias("month"), month("next1_block_timestamp").alias("later_month"),
        (F.ln(F.col("next1_wei").cast("double")) - F.ln(F.col("wei").cast("double"))).alias("log_ratio"),
    ).where("month < later_month")


def month_levels(pairs: list[tuple[int, int, int, float]]) -> list[tuple[int, int, float | None]]:
    """Per month its number of pairs and its index, 100 in the first month, from (month, later month, n, summed log ratio).

    Months that no chain of pairs links to the first have no index.
    """
    months = sorted({m for a, b, *_ in pairs for m in (a, b)})
    at = {m: i for i, m in enumerate(months)}
    weight, pull, count = np.zeros((len(months),) * 2), np.zeros(len(months)), [0] * len(months)
    for a, b, n, total in pairs:
        i, j = at[a], at[b]
        weight[i, j] += n
        weight[j, i] += n
        pull[j] += total
        pull[i] -= total
        count[i] += n
        count[j] += n
    linked, new = set(), {0} if months else set()
    while new:
        linked |= new
        new = {int(j) for i in new for j in np.flatnonzero(weight[i])} - linked
    inner = sorted(linked - {0})
    system = np.diag(weight.sum(1)) - weight
    level = dict(zip(inner, np.linalg.solve(system[np.ix_(inner, inner)], pull[inner]))) | {0: 0.0}
    return [(m, count[i], float(100 * np.exp(level[i])) if i in linked else None) for i, m in enumerate(months)]


def repeat_sales_price_index(transfers: DataFrame) -> DataFrame:
    """Monthly price index by least squares over all repeat sales.

    Pairs are summed per pair of months first, so the equations that the
    driver solves have one unknown per calendar month, however many sales.
    """
    sums = repeat_sales(transfers).groupBy("month", "later_month").agg(F.count(F.lit(1)), F.sum("log_ratio")).collect()
    levels = transfers.sparkSession.createDataFrame(
        month_levels([tuple(r) for r in sums]), "month long, pairs long, price_index double")
    return levels.withColumn("month", F.timestamp_seconds("month"))
