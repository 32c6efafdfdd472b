"""Marketplace sales.

A stored trade row is one token of one sale and carries the whole sale
document, so a bundle repeats its full price on each token row. Sale-level
figures first reduce rows to one per transaction (keeping the least
document text) and never add prices of different currencies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nftlake.functions import json as J
from nftlake.functions.time import parse_block_time, utc_month_start
from nftlake.functions.wei import whole_price

_FIELDS = ["transaction_hash", "transaction_index", "token_ids", "seller_address", "buyer_address", "token_address",
           "marketplace_address", "price", "price_token_address", "block_timestamp", "block_number", "block_hash"]


def _token_ids(doc: Column) -> Column:
    return F.transform(J.elements(J.field(doc, "token_ids")), J.text_of)


def parse_trades(raw_trades: DataFrame) -> DataFrame:
    """Typed trade rows from sale documents; invalid JSON gives nothing, repeats stay."""
    d = J.with_document(raw_trades.select("nft_address", "token_id", "json_data"), _FIELDS).where(J.is_object("doc"))
    doc = F.col("doc")
    return d.select(
        "nft_address", "token_id",
        J.json_text_or_null(doc, "transaction_hash").alias("transaction_hash"),
        J.json_whole_number(doc, "transaction_index").alias("transaction_index"),
        _token_ids(doc).alias("token_ids"),
        J.json_text_or_null(doc, "seller_address").alias("seller_address"),
        J.json_text_or_null(doc, "buyer_address").alias("buyer_address"),
        J.json_text_or_null(doc, "token_address").alias("token_address"),
        J.json_text_or_null(doc, "marketplace_address").alias("marketplace_address"),
        whole_price(J.json_text_or_null(doc, "price")).alias("price"),
        J.json_text_or_null(doc, "price_token_address").alias("price_token_address"),
        parse_block_time(J.json_string(doc, "block_timestamp")).alias("block_timestamp"),
        J.json_whole_number(doc, "block_number").alias("block_number"),
        J.json_text_or_null(doc, "block_hash").alias("block_hash"),
    )


def sales(raw_trades: DataFrame) -> DataFrame:
    """One row per sale (transaction): the least document among its valid rows, parsed."""
    v = raw_trades.select("transaction_hash", "json_data").where(J.json_is_valid("json_data"))
    one = v.groupBy("transaction_hash").agg(F.min("json_data").alias("json_data"))
    d = J.with_document(one, _FIELDS)
    doc = F.col("doc")
    ids = _token_ids(doc)
    return d.select(
        "transaction_hash",
        J.json_string(doc, "token_address").alias("token_address"),
        J.json_string(doc, "price_token_address").alias("price_token_address"),
        J.json_string(doc, "marketplace_address").alias("marketplace_address"),
        whole_price(J.json_text_or_null(doc, "price")).alias("price"),
        F.when(ids.isNotNull(), F.size(ids)).alias("tokens"),
        parse_block_time(J.json_string(doc, "block_timestamp")).alias("block_timestamp"),
    )


def sale_volume_by_currency(raw_trades: DataFrame) -> DataFrame:
    """Per (collection, currency): sales, tokens sold and exact volume, bundles counted once."""
    s = sales(raw_trades)
    return s.groupBy("token_address", "price_token_address").agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum("tokens").cast("bigint").alias("tokens"),
        F.try_sum("price").cast("decimal(38,0)").alias("volume"),
    )


def marketplace_share(raw_trades: DataFrame) -> DataFrame:
    """Sales and volume per (UTC month, marketplace, currency) and the share of the month's sales."""
    s = sales(raw_trades).where(F.col("block_timestamp").isNotNull())
    g = s.groupBy(utc_month_start("block_timestamp").alias("month"), "marketplace_address", "price_token_address").agg(
        F.count(F.lit(1)).alias("sales"),
        F.try_sum("price").cast("decimal(38,0)").alias("volume"),
    )
    month_sales = g.groupBy("month").agg(F.sum("sales").alias("month_sales"))
    j = g.join(month_sales, "month", "inner")
    return j.select("month", "marketplace_address", "price_token_address", "sales", "volume",
                    (F.col("sales") / F.col("month_sales")).cast("double").alias("share"))


def trade_transfer_reconciliation(raw_trades: DataFrame, transfers: DataFrame) -> DataFrame:
    """Each sale token checked against transfers: 'ok', 'missing' or 'buyer_mismatch'."""
    v = raw_trades.select("transaction_hash", "token_id", "json_data").where(J.json_is_valid("json_data"))
    one = v.groupBy("transaction_hash", "token_id").agg(F.min("json_data").alias("json_data"))
    d = J.with_document(one, ["token_address", "buyer_address"])
    sale_tokens = d.select(
        "transaction_hash", "token_id",
        J.json_string(F.col("doc"), "token_address").alias("token_address"),
        J.json_string(F.col("doc"), "buyer_address").alias("buyer_address"),
    )
    t = transfers.select(
        F.col("transaction_hash").alias("t_hash"), F.col("token_id").alias("t_token"),
        F.col("token_address").alias("t_address"), "to_address", "log_index")
    j = sale_tokens.join(
        t,
        (F.col("transaction_hash") == F.col("t_hash")) & (F.col("token_id") == F.col("t_token"))
        & (F.col("token_address") == F.col("t_address")),
        "left",
    )
    g = j.groupBy("transaction_hash", "token_id", "token_address").agg(
        F.count_distinct("log_index").alias("matches"),
        F.count("t_hash").alias("rows"),
        F.max(F.coalesce(F.col("to_address") == F.col("buyer_address"), F.lit(False))).alias("buyer_ok"),
    )
    status = (F.when(F.col("rows") == 0, F.lit("missing"))
              .when(~F.col("buyer_ok"), F.lit("buyer_mismatch")).otherwise(F.lit("ok")))
    return g.select("transaction_hash", "token_id", "token_address", status.alias("status"),
                    F.col("matches").cast("bigint").alias("matches"))


def collection_case_conflicts(transfers: DataFrame, raw_tokens: DataFrame, raw_trades: DataFrame) -> DataFrame:
    """Spellings of each collection address that occurs in more than one letter case."""
    rows = (transfers.select(F.lit("nft_transfers").alias("table_name"), "nft_address")
            .unionByName(raw_tokens.select(F.lit("nft_token_raw").alias("table_name"), "nft_address"))
            .unionByName(raw_trades.select(F.lit("nft_trade_raw").alias("table_name"), "nft_address"))
            .where(F.col("nft_address").isNotNull()))
    counts = rows.groupBy(F.lower("nft_address").alias("address"), "table_name",
                          F.col("nft_address").alias("spelling")).agg(F.count(F.lit(1)).alias("rows"))
    conflicted = counts.groupBy("address").agg(F.count_distinct("spelling").alias("n")).where(F.col("n") >= 2)
    return counts.join(conflicted.select("address"), "address", "left_semi").select(
        "address", "table_name", "spelling", "rows")


