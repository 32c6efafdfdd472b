"""Collections, minters and contract types from the canonical token set."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nftlake.functions.alias import minter_alias
from nftlake.operators.ranking import number_rows, top_k


def collection_info(tokens: DataFrame) -> DataFrame:
    """Tokens per (nft_address, name, symbol); an address with two labels has two rows."""
    return tokens.groupBy("nft_address", "name", "symbol").agg(F.count(F.lit(1)).alias("count"))


def collection_labels(tokens: DataFrame) -> DataFrame:
    """One (name, symbol) per address: most tokens, then name, then symbol, NULLs last."""
    info = collection_info(tokens)
    best = info.groupBy("nft_address").agg(
        F.min(F.struct(
            (-F.col("count")).alias("c"),
            F.col("name").isNull().alias("nn"), F.col("name").alias("name"),
            F.col("symbol").isNull().alias("sn"), F.col("symbol").alias("symbol"),
        )).alias("b")
    )
    return best.select("nft_address", F.col("b.name").alias("name"), F.col("b.symbol").alias("symbol"))


def top_minters(tokens: DataFrame) -> DataFrame:
    """Tokens per minter (NULL its own group), alias and rank by count."""
    g = tokens.groupBy("minter_address").agg(F.count(F.lit(1)).alias("cnt"))
    g = g.withColumn("minter_name", minter_alias("minter_address"))
    r = number_rows(g, [F.col("cnt").desc(), F.col("minter_address").asc_nulls_last()], name="rank")
    return r.select("minter_address", "cnt", "minter_name", "rank")


def top_minted_collections(tokens: DataFrame) -> DataFrame:
    """Tokens per (nft_address, name), numbered by count."""
    g = tokens.groupBy("nft_address", "name").agg(F.count(F.lit(1)).alias("cnt"))
    r = number_rows(g, [F.col("cnt").desc(), F.col("nft_address").asc_nulls_last(),
                        F.col("name").asc_nulls_last()])
    return r.select("nft_address", "name", "cnt", "row_num")


def contract_type_counts(tokens: DataFrame) -> DataFrame:
    """Tokens per contract type, numbered by count."""
    g = tokens.groupBy("contract_type").agg(F.count(F.lit(1)).alias("cnt"))
    r = number_rows(g, [F.col("cnt").desc(), F.col("contract_type").asc_nulls_last()])
    return r.select("contract_type", "cnt", "row_num")


def collection_contract_types(tokens: DataFrame) -> DataFrame:
    """Tokens per (nft_address, contract_type), numbered in address order."""
    g = tokens.groupBy("nft_address", "contract_type").agg(F.count(F.lit(1)).alias("cnt"))
    r = number_rows(g, [F.col("nft_address").asc_nulls_last(), F.col("contract_type").asc_nulls_last(),
                        F.col("cnt").desc()])
    return r.select("nft_address", "contract_type", "cnt", "row_num")


def top_collections_preview(tokens: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` (nft_address, name, symbol) groups with most tokens."""
    info = collection_info(tokens)
    order = [F.col("count").desc(), F.col("nft_address").asc_nulls_last(), F.col("name").asc_nulls_last(),
             F.col("symbol").asc_nulls_last()]
    return top_k(info, order, k, "position").select("position", "nft_address", "name", "symbol", "count")


def minted_per_name(tokens: DataFrame) -> DataFrame:
    """Per collection name: total minted tokens and the average over its addresses."""
    g = tokens.groupBy("nft_address", "name").agg(F.count(F.lit(1)).alias("cnt"))
    return g.groupBy("name").agg(
        F.sum("cnt").cast("bigint").alias("total_minted"),
        (F.sum("cnt") / F.count(F.lit(1))).cast("double").alias("avg_minted"),
    )


def token_counts_at_least(tokens: DataFrame, min_count: int = 1) -> DataFrame:
    """Tokens per (name, nft_address), kept when at least ``min_count``."""
    g = tokens.groupBy("name", "nft_address").agg(F.count(F.lit(1)).alias("tokens"))
    return g.where(F.col("tokens") >= F.lit(min_count))
