"""API pages to stored rows, and the crawl bookkeeping around them.

A landed page is ``(feed, nft_address, fetched_at, body)`` where ``body``
is the API envelope ``{"total", "page", "page_size", "cursor", "result"}``.
Each result element is exploded into its own row and keeps its own JSON
text, so the stored ``json_data`` parses back to the item exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nftlake.functions import json as J
from nftlake.functions.text import number_or_zero
from nftlake.functions.time import load_time, parse_block_time
from nftlake.operators.ranking import number_rows
from nftlake.sources.locations import checkpoint_root
from nftlake.sources.schemas import PROGRESS_COLUMNS

PAGE_COLUMNS = ["feed", "nft_address", "fetched_at", "body"]
TRANSFER_KEY = ["nft_address", "transaction_hash", "log_index", "token_id"]
TRADE_KEY = ["nft_address", "transaction_hash", "token_id"]
TOKEN_KEY = ["nft_address", "token_address", "token_id"]
# Keys of a batch that are sent to every executor instead of shuffling the stored table.
BROADCAST_BYTES = 64 * 1024 * 1024


def page_items(pages: DataFrame, feed: str, fields: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """``(items, bad_pages)`` for one feed.

    A page is good when its body is a valid JSON object whose ``result`` is
    a list. ``items`` has one row per element, with the page columns, the
    element's position, ``item`` (its parsed ``fields``) and ``item_json``
    (its text). A small file can hold many long pages, so pages are spread
    over the tasks before they are parsed.
    """
    own = pages.where(F.col("feed") == F.lit(feed)).select(*PAGE_COLUMNS).repartition("fetched_at", "body")
    p = J.with_document(own, ["result"], "body")
    tagged = p.select(*PAGE_COLUMNS, F.explode(F.array(
        F.when(J.is_object("doc"), J.elements(J.field("doc", "result"))))).alias("result"))
    bad = tagged.where(F.col("result").isNull()).select(*PAGE_COLUMNS, F.lit("bad_page").alias("reason"))
    values = tagged.select(*PAGE_COLUMNS, F.posexplode("result").alias("pos", "value"))
    items = J.with_item(values, fields, "value").withColumn("item_json", J.json_of(F.col("value"))).drop("value")
    return items, bad


def flatten_contract_pages(pages: DataFrame) -> DataFrame:
    """One raw token row per item of each token page (repeated pages repeat rows)."""
    items, _ = page_items(pages, "tokens", ["token_address", "token_id"])
    return items.select(
        "nft_address",
        J.json_string("item", "token_address").alias("token_address"),
        J.json_string("item", "token_id").alias("token_id"),
        load_time("fetched_at").alias("insert_date"),
        F.col("item_json").alias("json_data"),
    )


TRANSFER_FIELDS = ["block_number", "block_timestamp", "block_hash", "transaction_hash", "transaction_index",
                   "log_index", "value", "contract_type", "transaction_type", "token_address", "token_id",
                   "from_address", "to_address", "amount", "verified", "operator"]


def _transfer_row(nft_address: Column) -> list[Column]:
    verified = J.json_text_or_null("item", "verified")
    verified_int = (F.when(verified.isin("true", "false"), verified.try_cast("boolean").cast("int"))
                    .when(verified.rlike("^-?[0-9]+$"), verified.try_cast("int")))
    return [
        nft_address.alias("nft_address"),
        J.json_whole_number("item", "block_number").alias("block_number"),
        parse_block_time(J.json_string("item", "block_timestamp")).alias("block_timestamp"),
        J.json_string("item", "block_hash").alias("block_hash"),
        J.json_string("item", "transaction_hash").alias("transaction_hash"),
        J.json_whole_number("item", "transaction_index").alias("transaction_index"),
        J.json_whole_number("item", "log_index").alias("log_index"),
        J.json_string("item", "value").alias("value"),
        J.json_string("item", "contract_type").alias("contract_type"),
        J.json_string("item", "transaction_type").alias("transaction_type"),
        J.json_string("item", "token_address").alias("token_address"),
        J.json_string("item", "token_id").alias("token_id"),
        J.json_string("item", "from_address").alias("from_address"),
        J.json_string("item", "to_address").alias("to_address"),
        J.json_string("item", "amount").alias("amount"),
        verified_int.alias("verified"),
        J.json_string("item", "operator").alias("operator"),
        F.col("item_json").alias("json_data"),
    ]


def flatten_transfer_pages(pages: DataFrame) -> DataFrame:
    """Typed transfer rows from transfer pages, block time parsed (NULL on failure)."""
    items, _ = page_items(pages, "transfers", TRANSFER_FIELDS)
    return items.select(*_transfer_row(F.col("nft_address")))


def explode_trade_tokens(pages: DataFrame) -> DataFrame:
    """One row per token of each sale on trade pages; an empty or missing token list gives none."""
    items, _ = page_items(pages, "trades", ["transaction_hash", "token_ids"])
    ids = J.elements(J.field("item", "token_ids"))
    return items.select(
        "nft_address",
        J.json_string("item", "transaction_hash").alias("transaction_hash"),
        F.explode(ids).alias("tid"),
        F.col("item_json").alias("json_data"),
    ).select("nft_address", "transaction_hash", J.text_of(F.col("tid")).alias("token_id"), "json_data")


def quarantine(df: DataFrame, reason: Column) -> tuple[DataFrame, DataFrame]:
    """``(good, bad)``: rows whose ``reason`` is NULL, and the others with their payload and reason."""
    tagged = df.withColumn("reason", reason)
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def first_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the least in ``order`` (ties resolved by the remaining columns)."""
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = df.groupBy(*keys).agg(F.min(F.struct(*order, *rest)).alias("__b"))
    return best.select(*keys, *[F.col("__b." + c).alias(c) for c in order + rest]).select(*df.columns)


def _key_match(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def insert_ignore(existing: DataFrame, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``incoming`` whose key is not in ``existing`` (the stored row wins).

    The incoming rows are checkpointed and their keys measured. Up to
    ``BROADCAST_BYTES`` of keys are broadcast, so the stored table is scanned
    for its key columns but not shuffled; more keys are joined by shuffle.
    """
    checkpoint_root(incoming.sparkSession)
    incoming = incoming.checkpoint()
    width = F.octet_length(F.concat_ws("", *[F.col(k).cast("string") for k in keys])) + F.lit(64)
    size = incoming.agg(F.sum(width)).first()[0] or 0

    def sent(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if size <= BROADCAST_BYTES else df

    batch_keys = sent(incoming.select(*keys).distinct())
    stored = existing.select(*keys)
    seen = sent(stored.join(batch_keys, _key_match(stored, batch_keys, keys), "left_semi").distinct())
    return incoming.join(seen, _key_match(incoming, seen, keys), "left_anti")


def new_token_rows(pages: DataFrame, stored_raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(new_rows, quarantined)`` of token pages against the stored raw token keys.

    New rows also carry the ``fetched_at`` of their page.
    """
    items, bad_pages = page_items(pages, "tokens", ["token_address", "token_id"])
    rows = items.select(
        F.lower("nft_address").alias("nft_address"),
        J.json_string("item", "token_address").alias("token_address"),
        J.json_string("item", "token_id").alias("token_id"),
        "fetched_at", "item_json", J.is_object("item").alias("is_obj"),
    )
    ok = F.col("is_obj") & F.col("token_address").isNotNull() & F.col("token_id").isNotNull()
    bad_items = rows.where(~ok).select(F.lit("tokens").alias("feed"), "nft_address", "fetched_at",
                                       F.col("item_json").alias("body"), F.lit("bad_item").alias("reason"))
    good = rows.where(ok).select("nft_address", "token_address", "token_id", "fetched_at", "item_json")
    best = first_per_key(good, TOKEN_KEY, ["fetched_at", "item_json"])
    stored = stored_raw.select(F.lower("nft_address").alias("nft_address"), "token_address", "token_id")
    fresh = insert_ignore(stored, best, TOKEN_KEY).select(
        *TOKEN_KEY, load_time("fetched_at").alias("insert_date"), F.col("item_json").alias("json_data"), "fetched_at")
    return fresh, bad_pages.unionByName(bad_items)


def new_transfer_rows(pages: DataFrame, stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(new_rows, quarantined)`` of transfer pages against the stored transfer events, with ``fetched_at``."""
    items, bad_pages = page_items(pages, "transfers", TRANSFER_FIELDS)
    rows = items.select(*_transfer_row(F.lower("nft_address")), "fetched_at",
                        J.is_object("item").alias("is_obj"))
    ok = (F.col("is_obj") & F.col("block_timestamp").isNotNull() & F.col("transaction_hash").isNotNull()
          & F.col("log_index").isNotNull() & F.col("token_id").isNotNull())
    bad_items = rows.where(~ok).select(F.lit("transfers").alias("feed"), "nft_address", "fetched_at",
                                       F.col("json_data").alias("body"), F.lit("bad_item").alias("reason"))
    good = rows.where(ok).drop("is_obj")
    best = first_per_key(good, TRANSFER_KEY, ["fetched_at", "json_data"])
    existing = stored.select(F.lower("nft_address").alias("nft_address"), "transaction_hash", "log_index", "token_id")
    fresh = insert_ignore(existing, best, TRANSFER_KEY)
    return fresh.select(*stored.columns, "fetched_at"), bad_pages.unionByName(bad_items)


def new_trade_rows(pages: DataFrame, stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(new_rows, quarantined)`` of trade pages: one row per sale token not yet stored, with ``fetched_at``."""
    items, bad_pages = page_items(pages, "trades", ["transaction_hash", "token_ids"])
    rows = items.select(
        F.lower("nft_address").alias("nft_address"),
        J.json_string("item", "transaction_hash").alias("transaction_hash"),
        J.elements(J.field("item", "token_ids")).alias("ids"),
        "fetched_at", "item_json", J.is_object("item").alias("is_obj"),
    )
    ok = F.col("is_obj") & F.col("transaction_hash").isNotNull()
    bad_items = rows.where(~ok).select(F.lit("trades").alias("feed"), "nft_address", "fetched_at",
                                       F.col("item_json").alias("body"), F.lit("bad_item").alias("reason"))
    exploded = rows.where(ok).select("nft_address", "transaction_hash", F.explode("ids").alias("tid"),
                                     "fetched_at", "item_json")
    exploded = exploded.select("nft_address", "transaction_hash", J.text_of(F.col("tid")).alias("token_id"),
                               "fetched_at", "item_json")
    best = first_per_key(exploded, TRADE_KEY, ["fetched_at", "item_json"])
    existing = stored.select(F.lower("nft_address").alias("nft_address"), "transaction_hash", "token_id")
    fresh = insert_ignore(existing, best, TRADE_KEY).select(
        *TRADE_KEY, F.col("item_json").alias("json_data"), "fetched_at")
    return fresh, bad_pages.unionByName(bad_items)


# --- crawl bookkeeping ------------------------------------------------------------


def _crawler_order(feed: Column) -> list[Column]:
    ascending = feed != F.lit("transfers")
    return [
        F.when(ascending, F.col("api_total").isNotNull().cast("int")).otherwise(F.col("api_total").isNull().cast("int")),
        F.when(ascending, F.col("api_total")).otherwise(-F.col("api_total")),
        F.col("nft_address").asc_nulls_last(),
    ]


def _pending(progress: DataFrame) -> Column:
    base = (F.col("fully_processed") == F.lit(False)) & (F.col("in_progress") == F.lit(False))
    tokens_ok = (F.col("feed") != F.lit("tokens")) | (F.col("api_total") > 0)
    return F.coalesce(base & tokens_ok, F.lit(False))


def pending_collections(progress: DataFrame) -> DataFrame:
    """Collections of each feed neither finished nor in progress, numbered in crawler order.

    Tokens and trades go by ``api_total`` ascending (NULL first), transfers
    descending (NULL last), ties by address. There are only three feeds, so
    the numbering is range-partitioned rather than one window per feed.
    """
    p = progress.where(_pending(progress)).select("feed", "nft_address", "api_total", "api_page", "api_cursor")
    return number_rows(p, _crawler_order(F.col("feed")), within=["feed"], name="position")


def claim_collections(progress: DataFrame, k: int = 5) -> DataFrame:
    """Every progress row, with the first ``k`` pending rows of each feed marked in progress."""
    p = progress.select(*PROGRESS_COLUMNS).withColumn("__pending", _pending(progress))
    ranked = number_rows(p, _crawler_order(F.col("feed")), within=["feed", "__pending"], name="__r")
    claimed = F.col("__pending") & (F.col("__r") <= F.lit(k))
    return ranked.withColumn("in_progress", F.when(claimed, F.lit(True)).otherwise(F.col("in_progress"))).select(
        *PROGRESS_COLUMNS)


def mark_in_progress(progress: DataFrame, claimed: DataFrame, flag: bool) -> DataFrame:
    """Sets (or clears) ``in_progress`` for the (feed, nft_address) rows in ``claimed``."""
    c = claimed.select("feed", "nft_address").distinct().withColumn("__hit", F.lit(True))
    j = progress.join(c, ["feed", "nft_address"], "left")
    return j.withColumn("in_progress", F.when(F.col("__hit"), F.lit(flag)).otherwise(F.col("in_progress"))).select(
        *PROGRESS_COLUMNS)


def completion_status(progress: DataFrame) -> DataFrame:
    """Marks a collection finished when its pages cover a non-zero total, and clears the flag."""
    covered = (number_or_zero("api_total") > 0) & (
        (number_or_zero("api_page") + 1) * number_or_zero("api_page_size") >= number_or_zero("api_total"))
    return progress.withColumn("fully_processed", F.coalesce(F.col("fully_processed"), F.lit(False)) | covered) \
        .withColumn("in_progress", F.lit(False)).select(*PROGRESS_COLUMNS)


def page_facts(pages: DataFrame) -> DataFrame:
    """What crawl progress needs of each readable page: its counters, its cursor and its number of items."""
    p = J.with_document(pages.select(*PAGE_COLUMNS), ["total", "page", "page_size", "cursor", "result"], "body")
    total = J.json_integer(F.col("doc"), "total")
    page = J.json_integer(F.col("doc"), "page")
    size = J.json_integer(F.col("doc"), "page_size")
    cursor = J.json_string(F.col("doc"), "cursor")
    n_items = F.coalesce(F.size(J.elements(J.field("doc", "result"))), F.lit(0))
    ok = J.is_object("doc") & total.isNotNull() & page.isNotNull() & size.isNotNull()
    return p.where(F.coalesce(ok, F.lit(False))).select(
        "feed", "nft_address", "fetched_at", total.alias("total"), page.alias("page"), size.alias("page_size"),
        cursor.alias("cursor"), F.greatest(n_items, F.lit(0)).alias("items"))


def update_progress(progress: DataFrame, pages: DataFrame) -> DataFrame:
    """Crawl state per (feed, nft_address) after a set of fetched pages."""
    return progress_with_facts(progress, page_facts(pages))


def progress_with_facts(progress: DataFrame, parsed: DataFrame) -> DataFrame:
    """Crawl state per (feed, nft_address) after the pages described by ``page_facts``.

    Counters come from the latest page (greatest fetched_at, then page
    number); the cursor is the latest non-NULL one; items are counted once
    per distinct page number, added to the stored count; a NULL latest
    cursor, or pages covering a non-zero total, finishes the crawl.
    """
    per_page = parsed.groupBy("feed", "nft_address", "page").agg(F.max("items").alias("items"))
    counted = per_page.groupBy("feed", "nft_address").agg(F.sum("items").cast("bigint").alias("seen"))
    latest = parsed.groupBy("feed", "nft_address").agg(
        F.max(F.struct("fetched_at", "page", "total", "page_size", "cursor")).alias("l"),
        F.max_by("cursor", F.struct(F.col("cursor").isNotNull(), "fetched_at", "page")).alias("last_cursor"),
    )
    state = latest.join(counted, ["feed", "nft_address"], "inner").select(
        "feed", "nft_address", F.col("l.fetched_at").alias("p_ts"), F.col("l.total").alias("p_total"),
        F.col("l.page").alias("p_page"), F.col("l.page_size").alias("p_size"),
        F.col("l.cursor").alias("p_cursor"), "last_cursor", "seen")
    old = progress.select(*PROGRESS_COLUMNS)
    j = old.join(state, ["feed", "nft_address"], "full")
    has = F.col("p_ts").isNotNull()
    finished = F.col("p_cursor").isNull() | (
        (F.col("p_total") > 0) & ((F.col("p_page") + 1) * F.col("p_size") >= F.col("p_total")))
    return j.select(
        "feed", "nft_address",
        F.col("total_token_ids"),
        F.when(has, F.coalesce("total_processed", F.lit(0)) + F.col("seen")).otherwise(F.col("total_processed"))
        .cast("bigint").alias("total_processed"),
        F.when(has, F.col("p_ts")).otherwise(F.col("timestamp")).alias("timestamp"),
        F.when(has, F.col("p_total")).otherwise(F.col("api_total")).alias("api_total"),
        F.when(has, F.col("p_page")).otherwise(F.col("api_page")).alias("api_page"),
        F.when(has, F.col("p_size")).otherwise(F.col("api_page_size")).alias("api_page_size"),
        F.when(has, F.coalesce(F.col("last_cursor"), F.col("api_cursor"))).otherwise(F.col("api_cursor"))
        .alias("api_cursor"),
        F.when(has, finished).otherwise(F.col("fully_processed")).alias("fully_processed"),
        F.when(has, F.lit(False)).otherwise(F.col("in_progress")).alias("in_progress"),
    )


def collection_list_progress(lines: DataFrame, as_of: Column) -> tuple[DataFrame, DataFrame]:
    """``(progress, quarantined)`` from ``count;address`` list lines.

    Lines are trimmed (carriage returns included) and split at the first
    ';'. A count of ASCII digits and a ``0x`` + 40 hex address are accepted;
    addresses are lower-cased and the largest count of an address wins.
    """
    t = lines.select("line", F.regexp_replace("line", r"^[\s]+|[\s]+$", "").alias("l"))
    pos = F.instr("l", ";")
    count = F.regexp_replace(F.when(pos > 0, F.substring_index("l", ";", 1)), r"[\s]+$", "")
    address = F.regexp_replace(F.when(pos > 0, F.expr("substring(l, instr(l, ';') + 1)")), r"^[\s]+|[\s]+$", "")
    t = t.select("line", count.alias("c"), address.alias("a"))
    ok = F.coalesce(F.col("c").rlike("^[0-9]+$") & F.col("a").rlike("^0[xX][0-9a-fA-F]{40}$"), F.lit(False))
    good = t.where(ok).select(F.lower("a").alias("nft_address"), F.col("c").try_cast("bigint").alias("n"))
    bad = t.where(~ok).select("line", F.lit("unreadable_line").alias("reason"))
    g = good.groupBy("nft_address").agg(F.max("n").alias("total_token_ids"))
    progress = g.select(
        F.lit("tokens").alias("feed"), "nft_address", "total_token_ids",
        F.lit(0).cast("bigint").alias("total_processed"), as_of.alias("timestamp"),
        F.lit(None).cast("bigint").alias("api_total"), F.lit(None).cast("bigint").alias("api_page"),
        F.lit(None).cast("bigint").alias("api_page_size"), F.lit(None).cast("string").alias("api_cursor"),
        F.lit(False).alias("fully_processed"), F.lit(False).alias("in_progress"),
    )
    return progress, bad
