"""What happened when: classified events, changed documents, returning buyers, copied names, missing items."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nftlake.functions import json as J
from nftlake.functions.time import utc_day
from nftlake.functions.wei import ZERO_ADDRESS, whole_price
from nftlake.operators.documents import least_document, rows_of
from nftlake.operators.tokens import TOKEN_KEY, valid_token_objects

EVENT = ["nft_address", "transaction_hash", "log_index", "token_id"]
SALE = ["nft_address", "transaction_hash", "token_id"]


def _lower(df: DataFrame) -> DataFrame:
    return df.withColumn("spelling", F.col("nft_address")).withColumn("nft_address", F.lower("nft_address"))


def market_event_ledger(transfers: DataFrame, trades: DataFrame) -> DataFrame:
    """Every transfer event once, as mint, burn, sale or transfer, sales with marketplace, currency and price.

    An event is a sale if a stored sale names its transaction, token and
    buyer. A bundle's price stays whole on each of its events.
    """
    events = least_document(_lower(transfers), EVENT, ["block_timestamp", "from_address", "to_address", "value"],
                            ("spelling",))
    doc = J.with_document(_lower(trades), ["buyer_address", "marketplace_address", "price_token_address", "price",
                                           "token_ids"]).where(J.is_object("doc"))
    of_sale = ["buyer_address", "marketplace_address", "price_token_address"]
    sales = doc.select(
        *SALE, "json_data", *[J.json_text_or_null("doc", f).alias(f) for f in of_sale],
        whole_price(J.json_text_or_null("doc", "price")).alias("sale_price"),
        F.when(J.elements(J.field("doc", "token_ids")).isNotNull(), F.size(J.elements(J.field("doc", "token_ids"))))
        .cast("bigint").alias("sale_tokens"))
    of_sale += ["sale_price", "sale_tokens"]
    sales = least_document(sales, SALE, of_sale).withColumn("sold", F.lit(True))
    kind = (F.when(F.col("from_address") == ZERO_ADDRESS, "mint").when(F.col("to_address") == ZERO_ADDRESS, "burn")
            .when(F.col("sold") & (F.col("to_address") == F.col("buyer_address")), "sale").otherwise("transfer"))
    joined = events.join(sales, SALE, "left").withColumn("kind", kind)
    return joined.select(*EVENT, "block_timestamp", "from_address", "to_address", "value", "kind",
                         *[F.when(F.col("kind") == "sale", F.col(c)).alias(c) for c in of_sale[1:]])


def token_metadata_changes(raw: DataFrame) -> DataFrame:
    """Each displayed field that a later document of a token shows differently from the one before.

    Only tokens with several rows are read any further, so few documents move.
    """
    several = raw.groupBy(*TOKEN_KEY).count().where("count > 1")
    top = ["name", "symbol", "token_uri", "minter_address"]
    d = valid_token_objects(rows_of(raw, several, TOKEN_KEY), [*top, "normalized_metadata"])
    d = J.with_item(d.withColumn("metadata", J.field("doc", "normalized_metadata")), ["name", "description", "image"],
                    "metadata", "meta")
    values = {f: J.json_string("doc", f) for f in top} | {
        "token_name": J.json_string("meta", "name"), "description": J.json_string("meta", "description"),
        "image": J.json_string("meta", "image")}
    d = d.select(*TOKEN_KEY, "insert_date", "json_data", F.struct(*[v.alias(f) for f, v in values.items()]).alias("new"))
    before = F.lag("new").over(Window.partitionBy(*TOKEN_KEY).orderBy("insert_date", "json_data"))
    d = d.withColumn("old", before).where("old is not null")
    fields = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"old.{f}").alias("old_value"),
                                F.col(f"new.{f}").alias("new_value")) for f in values])
    return d.select(*TOKEN_KEY, F.col("insert_date").alias("changed_at"), F.inline(fields)).where(
        "not (old_value <=> new_value)").select(*TOKEN_KEY, "field", "changed_at", "old_value", "new_value")


def buyer_cohort_retention(transfers: DataFrame) -> DataFrame:
    """For the buyers who began in one month, how many buy again in each later month."""
    bought = transfers.where(F.col("block_timestamp").isNotNull() & (F.col("to_address") != ZERO_ADDRESS))
    day = utc_day("block_timestamp")
    # A buyer has at most one entry per calendar month.
    months = bought.groupBy("to_address").agg(F.collect_set(F.year(day) * 12 + F.month(day) - 1).alias("months"))
    active = months.select(F.array_min("months").alias("first"), F.explode("months").alias("month"))
    began = F.unix_date(F.make_date(F.floor(F.col("first") / 12).cast("int"), F.col("first") % 12 + 1, F.lit(1)))
    counts = active.groupBy("first", "month").agg(F.count(F.lit(1)).alias("active")).select(
        F.timestamp_seconds(began.cast("bigint") * 86_400).alias("cohort"),
        (F.col("month") - F.col("first")).cast("bigint").alias("months_later"), "active")
    size = F.max(F.when(F.col("months_later") == 0, F.col("active"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("cohort_size", size).select(
        "cohort", "months_later", "cohort_size", "active", (F.col("active") / F.col("cohort_size")).alias("retention"))


def copycat_collections(raw: DataFrame) -> DataFrame:
    """Collections that carry the name of one minted earlier, whatever its letter case and spacing."""
    d = valid_token_objects(raw, ["name", "block_number_minted"])
    space = F.regexp_replace(F.lower(J.json_string("doc", "name")), r"(?U)\s+", " ")
    d = d.select(F.lower("token_address").alias("token_address"), "token_id", F.trim(space).alias("form"),
                 J.json_whole_number("doc", "block_number_minted").alias("block"))
    blocks = d.groupBy("token_address").agg(F.min("block").alias("first_block"))
    named = d.where("form <> ''").select("token_address", "form", "token_id").distinct().groupBy(
        "token_address", "form").agg(F.count(F.lit(1)).alias("n"))
    named = named.groupBy("token_address").agg(F.min(F.struct((-F.col("n")).alias("n"), "form")).alias("f")).select(
        "token_address", F.col("f.form").alias("name_form")).join(blocks, "token_address")
    originals = named.groupBy("name_form").agg(F.min(F.struct(
        F.col("first_block").isNull().alias("unknown"), F.col("first_block").alias("block"),
        F.col("token_address").alias("address"))).alias("o"))
    return named.join(originals, "name_form").where(F.col("token_address") != F.col("o.address")).select(
        "token_address", "name_form", "first_block", F.col("o.address").alias("original_address"),
        F.col("o.block").alias("original_block"))


def crawl_completeness(progress: DataFrame, tokens: DataFrame, transfers: DataFrame, trades: DataFrame) -> DataFrame:
    """Stored items of each crawled collection beside the total that the API reported."""
    def stored(feed: str, df: DataFrame, item: list[str]) -> DataFrame:
        items = df.select(F.lower("nft_address").alias("nft_address"), *item).distinct()
        return items.groupBy("nft_address").agg(F.count(F.lit(1)).alias("stored")).withColumn("feed", F.lit(feed))

    held = stored("tokens", tokens, ["token_address", "token_id"]).unionByName(
        stored("transfers", transfers, ["transaction_hash", "log_index", "token_id"])).unionByName(
        stored("trades", trades, ["transaction_hash"]))
    state = progress.groupBy("feed", F.lower("nft_address").alias("nft_address")).agg(
        F.max(F.when(F.col("api_total") > 0, F.col("api_total"))).alias("expected"),
        F.max(F.coalesce("fully_processed", F.lit(False))).alias("finished"), F.lit(True).alias("tracked"))
    j = state.join(held, ["feed", "nft_address"], "full").withColumn("stored", F.coalesce("stored", F.lit(0)))
    missing = F.when(F.col("expected").isNotNull(), F.greatest(F.col("expected") - F.col("stored"), F.lit(0)))
    j = j.withColumn("missing", missing).withColumn("finished", F.coalesce("finished", F.lit(False)))
    status = (F.when(F.col("tracked").isNull(), "untracked").when(F.col("expected").isNull(), "unknown")
              .when(F.col("missing") == 0, "complete").when(F.col("finished"), "gap").otherwise("open"))
    return j.select("feed", "nft_address", "expected", "stored", "missing", "finished", status.alias("status"))
