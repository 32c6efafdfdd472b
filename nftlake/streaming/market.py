"""Streaming market aggregates that keep late rows.

Block times of backfilled rows can be months old, so these queries use no
watermark: state holds one row per key (collection and day, token, or buyer
and half hour), and late rows update it. State grows with the keys, not
with rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from nftlake.functions.time import utc_day
from nftlake.functions.wei import to_wei, wei_difference
from nftlake.sources.schemas import TRANSFERS
from nftlake.streaming.common import latest_per_key, read_stream, run_locations, write_batch

DAILY_COLUMNS = ["nft_address", "day", "transfers", "paid_transfers", "volume"]
DAILY_SCHEMA = StructType([
    StructField("nft_address", StringType()), StructField("day", DateType()),
    StructField("transfers", LongType()), StructField("paid_transfers", LongType()),
    StructField("volume", DecimalType(38, 0)),
])
VALUE_COLUMNS = ["nft_address", "token_id", "first_transfer", "last_transfer", "difference"]
VALUE_SCHEMA = StructType([
    StructField("nft_address", StringType()), StructField("token_id", StringType()),
    StructField("first_transfer", DecimalType(38, 0)), StructField("last_transfer", DecimalType(38, 0)),
    StructField("difference", DecimalType(38, 0)),
])
SESSION_COLUMNS = ["buyer_address", "session_start", "session_end", "transfers", "total_value"]


def daily_volume_updates(stream: DataFrame) -> DataFrame:
    """Running count, paid count and exact wei per (collection, UTC day)."""
    t = stream.where(F.col("block_timestamp").isNotNull()).select(
        "nft_address", utc_day("block_timestamp").alias("day"), to_wei("value").alias("wei"))
    return t.groupBy("nft_address", "day").agg(
        F.count(F.lit(1)).alias("transfers"),
        F.count(F.when(F.col("wei") > 0, F.lit(1))).alias("paid_transfers"),
        F.try_sum("wei").cast("decimal(38,0)").alias("volume"),
    )


def token_value_updates(stream: DataFrame) -> DataFrame:
    """Running first and last transfer of each token in chain order."""
    chain = ["block_timestamp", "block_number", "transaction_index", "log_index"]
    t = stream.where(F.col("nft_address").isNotNull() & F.col("token_id").isNotNull()
                     & F.col("block_timestamp").isNotNull()).select(
        "nft_address", "token_id", *chain, to_wei("value").alias("wei"))
    g = t.groupBy("nft_address", "token_id").agg(
        F.min(F.struct(*chain, "wei")).alias("f"), F.max(F.struct(*chain, "wei")).alias("l"))
    return g.select("nft_address", "token_id", F.col("f.wei").alias("first_transfer"),
                    F.col("l.wei").alias("last_transfer"),
                    wei_difference(F.col("l.wei"), F.col("f.wei")).alias("difference"))


def _run_update_log(query: DataFrame, ckpt: str, out: str, trigger_once: bool = True) -> None:
    w = query.writeStream.outputMode("update").option("checkpointLocation", ckpt).foreachBatch(
        lambda df, batch_id: write_batch(df, out, batch_id))
    w = w.trigger(availableNow=True) if trigger_once else w
    w.start().awaitTermination()


def daily_collection_volume_stream(spark: SparkSession, tables_dir: str, ckpt: str | None = None,
                                   out: str | None = None) -> DataFrame:
    """Streams transfers into per-collection daily totals; returns the table after the available input."""
    if ckpt is None or out is None:
        ckpt, out = run_locations(spark, "daily_collection_volume")
    stream = read_stream(spark, tables_dir, "nft_transfers", TRANSFERS)
    _run_update_log(daily_volume_updates(stream), ckpt, out)
    return latest_per_key(spark, out, ["nft_address", "day"], DAILY_COLUMNS, DAILY_SCHEMA)


def token_value_change_stream(spark: SparkSession, tables_dir: str, ckpt: str | None = None,
                              out: str | None = None) -> DataFrame:
    """Streams transfers into each token's first/last value; upserts changed tokens per batch."""
    if ckpt is None or out is None:
        ckpt, out = run_locations(spark, "token_value_change_stream")
    stream = read_stream(spark, tables_dir, "nft_transfers", TRANSFERS)
    _run_update_log(token_value_updates(stream), ckpt, out)
    return latest_per_key(spark, out, ["nft_address", "token_id"], VALUE_COLUMNS, VALUE_SCHEMA)


# Purchases at most this many microseconds apart belong to one session.
SESSION_GAP = 30 * 60 * 1_000_000
SLOT_COLUMNS = ["buyer_address", "slot", "first_time", "last_time", "transfers", "valued", "total"]
SLOT_SCHEMA = "buyer_address string, slot bigint, first_time timestamp, last_time timestamp, " \
              "transfers bigint, valued bigint, total decimal(38,0)"


def purchase_slots(stream: DataFrame) -> DataFrame:
    """Running totals of each buyer's purchases per half-hour slot.

    Purchases of one slot are less than 30 minutes apart, so they always
    share a session, and a busy buyer is summed before the shuffle.
    """
    t = stream.where(F.col("to_address").isNotNull() & F.col("block_timestamp").isNotNull()).select(
        F.col("to_address").alias("buyer_address"), "block_timestamp", to_wei("value").alias("wei"))
    micros = F.unix_micros("block_timestamp")
    return t.groupBy("buyer_address", (micros - F.pmod(micros, F.lit(SESSION_GAP))).alias("slot")).agg(
        F.min("block_timestamp").alias("first_time"), F.max("block_timestamp").alias("last_time"),
        F.count(F.lit(1)).alias("transfers"), F.count("wei").alias("valued"),
        F.try_sum("wei").try_cast("decimal(38,0)").alias("total"))


def sessions_of_slots(slots: DataFrame) -> DataFrame:
    """Joins neighbouring slots into sessions; a buyer has at most 48 slots a day, however many purchases.

    A total that needs more than 38 digits is NULL.
    """
    in_time = Window.partitionBy("buyer_address").orderBy("slot")
    idle = F.unix_micros("first_time") - F.unix_micros(F.lag("last_time").over(in_time))
    numbered = slots.withColumn("starts", F.coalesce(idle > SESSION_GAP, F.lit(True)).cast("int")).withColumn(
        "session", F.sum("starts").over(in_time))
    overflowed = F.coalesce(F.bool_or(F.col("total").isNull() & (F.col("valued") > 0)), F.lit(False))
    return numbered.groupBy("buyer_address", "session").agg(
        F.min("first_time").alias("session_start"), F.max("last_time").alias("session_end"),
        F.sum("transfers").alias("transfers"),
        F.when(~overflowed, F.try_sum("total").try_cast("decimal(38,0)")).alias("total_value"),
    ).select(*SESSION_COLUMNS)


def buyer_activity_sessions(spark: SparkSession, tables_dir: str, ckpt: str | None = None,
                            out: str | None = None) -> DataFrame:
    """Streams purchases into half-hour totals and returns the buyer sessions they form.

    State holds one row per buyer and active half hour. A late purchase
    updates its slot and can so join or bridge old sessions without a
    watermark.
    """
    if ckpt is None or out is None:
        ckpt, out = run_locations(spark, "buyer_activity_sessions")
    stream = read_stream(spark, tables_dir, "nft_transfers", TRANSFERS)
    _run_update_log(purchase_slots(stream), ckpt, out)
    return sessions_of_slots(latest_per_key(spark, out, ["buyer_address", "slot"], SLOT_COLUMNS, SLOT_SCHEMA))
