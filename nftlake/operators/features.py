"""What was known before each sale, as input for price prediction.

A busy collection or buyer may hold a large part of all sales. Its sales are
therefore split by day: figures of whole earlier days come from one short row
a day, and only the sales of one day are put in order by a task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nftlake.functions.wei import to_wei
from nftlake.operators.documents import least_document

SALE_KEY = ["nft_address", "transaction_hash", "log_index", "token_id"]
DAY = 86_400_000_000


def _with_earlier(sales: DataFrame, keys: list[str], name: str, of_rows: Column, of_days: Callable[[Column], Column],
                  join: Callable[[Column, Column], Column], days: int | None = None) -> DataFrame:
    """Adds ``name``: ``of_rows`` over the earlier sales with the same ``keys``.

    ``of_days`` sums up whole days, all earlier ones or the last ``days``, and
    ``join`` adds the result to that of the sale's own day.
    """
    today = Window.partitionBy(*keys, "day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    past = Window.partitionBy(*keys).orderBy("day").rangeBetween(-days if days else Window.unboundedPreceding, -1)
    whole = sales.groupBy(*keys, "day").agg(of_rows.alias("whole")).select(
        *[F.col(c).alias(f"past_{c}") for c in (*keys, "day")], of_days(F.col("whole")).over(past).alias("past"))
    same = [F.col(c).eqNullSafe(F.col(f"past_{c}")) for c in (*keys, "day")]
    return sales.withColumn("today", of_rows.over(today)).join(whole, same).withColumn(
        name, join(F.col("today"), F.col("past"))).drop("today", "past", *[f"past_{c}" for c in (*keys, "day")])


def _plus(a: Column, b: Column) -> Column:
    return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))


def _a_week_ago(sales: DataFrame) -> DataFrame:
    """Per sale: count and wei of its collection's sales on the day a week before, from the same time of day on."""
    events = sales.select("nft_address", "day", "at", F.lit(1).alias("n"), F.col("wei").cast("double").alias("w"),
                          *[F.lit(None).cast(sales.schema[c].dataType).alias(f"for_{c}") for c in SALE_KEY],
                          F.lit(False).alias("asks"))
    asking = sales.select("nft_address", F.col("day") - 7, F.col("at") - 7 * DAY, F.lit(0), F.lit(0.0), *SALE_KEY,
                          F.lit(True))
    # Latest first: a growing frame is read in one pass.
    rest = Window.partitionBy("nft_address", "day").orderBy(F.col("at").desc()).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    return events.union(asking).select(
        "asks", *[f"for_{c}" for c in SALE_KEY], F.sum("n").over(rest).alias("rest_n"),
        F.sum("w").over(rest).alias("rest_wei")).where("asks").drop("asks")


def sale_price_features(transfers: DataFrame) -> DataFrame:
    """Each paid transfer with what earlier ones tell about its token, collection and buyer.

    Earlier means a smaller block time, so sales of the same moment never
    know of each other. The week counts back seven days to the microsecond.
    """
    paid = transfers.where("block_timestamp is not null").select(
        *SALE_KEY, "block_timestamp", "to_address", to_wei("value").alias("wei"), "json_data").where("wei > 0")
    at = F.unix_micros("block_timestamp")
    sales = least_document(paid, SALE_KEY, ["block_timestamp", "to_address", "wei"]).select(
        "*", at.alias("at"), F.floor(at / F.lit(DAY)).cast("bigint").alias("day"))
    latest = F.max(F.struct("at", "wei", "block_timestamp"))
    amounts = F.count(F.lit(1)), F.sum(F.col("wei").cast("double"))
    out = _with_earlier(sales, ["nft_address", "token_id"], "last", latest, F.max, F.coalesce)
    out = _with_earlier(out, ["to_address"], "buyer_sales", amounts[0], F.sum, _plus)
    out = _with_earlier(out, ["nft_address"], "week_n", amounts[0], F.sum, _plus, days=6)
    out = _with_earlier(out, ["nft_address"], "week_wei", amounts[1], F.sum, _plus, days=6)
    out = out.join(_a_week_ago(sales), [F.col(c).eqNullSafe(F.col(f"for_{c}")) for c in SALE_KEY])
    n = F.col("week_n") + F.col("rest_n")
    return out.select(
        *SALE_KEY, "block_timestamp", "wei", F.col("last.wei").alias("last_wei"),
        F.col("last.block_timestamp").alias("last_sold_at"), n.alias("week_sales"),
        F.when(n > 0, (F.col("week_wei") + F.col("rest_wei")) / n).alias("week_avg_wei"),
        F.when(F.col("to_address").isNull(), 0).otherwise(F.col("buyer_sales")).cast("bigint").alias("buyer_sales"))
