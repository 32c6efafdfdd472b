"""Forecasts of weekly paid volume per collection.

One model serves all collections: a Poisson regression of a later week's
volume on what is known now, the collection's volume in the last 1, 4 and 13
weeks and how the whole market moved. It learns from every past week of every
collection, so a young collection borrows from the others. The expected
volume is a product of powers of these figures, and never negative.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nftlake.functions.time import utc_day
from nftlake.functions.wei import to_wei, wei_to_ether

EVENT = ["nft_address", "transaction_hash", "log_index", "token_id"]
# Weeks that the short and the long average look back.
SHORT, LONG = 4, 13
FEATURES = ["of_week", "of_short", "of_long", "of_market", "ahead", "ahead_of_long"]
# With fewer past examples the recent average is the forecast.
LEAST_EXAMPLES = 50


def weekly_volume(transfers: DataFrame) -> DataFrame:
    """Ether paid per collection and week (number of the week since 1970, from Monday, UTC), every event once."""
    paid = transfers.where("block_timestamp is not null").select(
        F.lower("nft_address").alias("nft_address"), *EVENT[1:], utc_day("block_timestamp").alias("day"),
        to_wei("value").alias("wei")).where("wei > 0")
    events = paid.groupBy(*EVENT).agg(F.min("day").alias("day"), F.max("wei").alias("wei"))
    week = F.floor((F.unix_date("day") + 3) / 7).cast("int")
    return events.groupBy("nft_address", week.alias("week")).agg(F.sum(wei_to_ether("wei")).alias("ether"))


def _market(volume: DataFrame) -> DataFrame:
    """How the market's last ``SHORT`` weeks compare with its last ``LONG``, as a logarithm: one row per week."""
    later = volume.groupBy("week").agg(F.sum("ether").alias("ether")).select(
        F.posexplode(F.sequence("week", F.col("week") + LONG - 1)).alias("age", "week"), "ether")
    recent = F.sum(F.when(F.col("age") < SHORT, F.col("ether"))) / SHORT
    return later.groupBy("week").agg(
        F.ln((F.coalesce(recent, F.lit(0.0)) + 1) / (F.sum("ether") / LONG + 1)).alias("of_market"))


def _known_at_week(volume: DataFrame, last: int, horizon: int) -> DataFrame:
    """Per collection, week up to ``last`` and weeks ahead: the features, and the later volume if it is known."""
    weeks = volume.groupBy("nft_address").agg(F.min("week").alias("first")).select(
        "nft_address", F.explode(F.sequence("first", F.lit(last))).alias("week"))
    # A collection has one short row per calendar week.
    own = Window.partitionBy("nft_address").orderBy("week")

    def average(n: int) -> Column:
        return F.avg("ether").over(own.rowsBetween(1 - n, 0))

    rows = weeks.join(volume, ["nft_address", "week"], "left").withColumn("ether", F.coalesce("ether", F.lit(0.0)))
    rows = rows.select("nft_address", "week", "ether", average(SHORT).alias("recent"), average(LONG).alias("longer"),
                       F.array(*[F.lead("ether", h).over(own) for h in range(1, horizon + 1)]).alias("later"))
    rows = rows.join(F.broadcast(_market(volume)), "week")  # one row per calendar week
    log = lambda c: F.ln(F.col(c) + 0.01)
    return rows.select(
        "nft_address", "week", F.col("recent"), F.posexplode("later").alias("step", "target"),
        log("ether").alias("of_week"), log("recent").alias("of_short"), log("longer").alias("of_long"), "of_market",
    ).withColumn("weeks_ahead", F.col("step") + 1).withColumn("ahead", F.ln(F.col("weeks_ahead").cast("double"))).withColumn(
        "ahead_of_long", F.col("ahead") * (F.col("of_long") - F.col("of_short")))


def forecast_volume(volume: DataFrame, last: int, horizon: int = 4) -> DataFrame:
    """Forecasts the ``horizon`` weeks after ``last`` from ``volume`` (nft_address, week, ether) up to ``last``.

    Returns nft_address, week, weeks_ahead, recent_ether (the weekly average
    that the forecast starts from) and forecast_ether, for every collection
    that ever had volume. Later weeks of ``volume`` are not looked at.
    """
    known = _known_at_week(volume.where(F.col("week") <= last), last, horizon)
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(known)
    now = rows.where(F.col("week") == last)
    past = rows.where("target is not null").select("features", "target").persist(StorageLevel.MEMORY_AND_DISK)
    examples = past.agg(F.count(F.lit(1)), F.sum("target")).first()
    if examples[0] >= LEAST_EXAMPLES and examples[1] > 0:
        model = GeneralizedLinearRegression(family="poisson", link="log", labelCol="target", regParam=1e-3, maxIter=50,
                                            predictionCol="forecast_ether").fit(past)
        now = model.transform(now)
    else:
        now = now.withColumn("forecast_ether", F.col("recent"))
    past.unpersist()
    return now.select("nft_address", (F.col("week") + F.col("weeks_ahead")).alias("week"), "weeks_ahead",
                      F.col("recent").alias("recent_ether"), "forecast_ether")


def weekly_volume_forecast(transfers: DataFrame, horizon: int = 4) -> DataFrame:
    """Each collection's expected paid volume in the coming weeks, from the last full week in the table on.

    The week in which the newest transfer falls is not over, so it is the
    first to be forecast. ``week_start`` is its Monday (UTC).
    """
    newest = transfers.agg(F.max(F.floor((F.unix_date(utc_day("block_timestamp")) + 3) / 7).cast("int"))).first()[0]
    out = forecast_volume(weekly_volume(transfers), (newest or 0) - 1, horizon)
    return out.select("nft_address", F.date_from_unix_date(F.col("week") * 7 - 3).alias("week_start"), "weeks_ahead",
                      "recent_ether", "forecast_ether")
