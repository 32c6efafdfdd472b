"""One spelling per collection and one row per item in the raw tables.

Crawls name a collection in several spellings and fetch items again. Most
items are stored once all the same, so only the rows of repeated items are
shuffled; the rest is copied as it is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nftlake.functions import json as J
from nftlake.operators.documents import rows_of
from nftlake.sources.locations import checkpoint_root

# What identifies an item in each raw table.
ITEM_KEYS = {
    "nft_token_raw": ["nft_address", "token_address", "token_id"],
    "nft_transfers": ["nft_address", "transaction_hash", "log_index", "token_id"],
    "nft_trade_raw": ["nft_address", "transaction_hash", "token_id"],
}


def one_row_per_item(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with nft_address in lower case and one whole row for each item.

    Rows with a valid JSON object come first, then the earliest insert_date
    if there is one, then the smallest json_data.
    """
    rows = rows.withColumn("nft_address", F.lower("nft_address"))
    checkpoint_root(rows.sparkSession)
    repeated = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where("n > 1").checkpoint()
    first = ["insert_date", "json_data"] if "insert_date" in rows.columns else ["json_data"]
    rest = [c for c in rows.columns if c not in (*keys, *first)]
    best = F.min(F.struct((~J.json_is_valid_object("json_data")).alias("broken"), *first, *rest)).alias("best")
    chosen = rows_of(rows, repeated, keys).groupBy(*keys).agg(best).select(*keys, "best.*")
    return rows_of(rows, repeated, keys, "left_anti").unionByName(chosen.select(*rows.columns))


def consolidation_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per lower-case nft_address: spellings and rows before, rows after, and rows whose document is broken."""
    # An address that is missing counts as one spelling.
    read = before.groupBy("nft_address").agg(F.count(F.lit(1)).alias("n")).groupBy(
        F.lower("nft_address").alias("nft_address")).agg(
        F.count(F.lit(1)).alias("spellings"), F.sum("n").alias("rows_before"))
    kept = after.groupBy(F.col("nft_address").alias("address")).agg(
        F.count(F.lit(1)).alias("rows_after"), F.count_if(~J.json_is_valid_object("json_data")).alias("broken"))
    return read.join(kept, F.col("nft_address").eqNullSafe(F.col("address"))).drop("address")
