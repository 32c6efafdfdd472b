"""Batch jobs that write result tables.

Each job reads the stored tables from a folder, computes its result, and
replaces its result table under the session's results location (see
``nftlake.sources.locations``). The returned DataFrame reads the written
table back, so what a caller sees is exactly what was stored. Jobs that
append (parsed tokens, quarantine) keep one target per source folder, so
rerunning over the same input adds nothing.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nftlake.functions.time import utc_month_label
from nftlake.functions.wei import to_wei
from nftlake.operators import catalog, consolidate, features, history, ingest, pricing, ranking, statements
from nftlake.operators import tokens as tok
from nftlake.operators import traders, trends, valuation
from nftlake.sources import files, locations, sinks
from nftlake.sources.schemas import TRANSFER_COLUMNS
from nftlake.sources.tables import (
    read_api_pages,
    read_collection_list,
    read_crawl_progress,
    read_table,
    read_token_raw,
    read_trade_raw,
    read_transfers,
)

log = logging.getLogger(__name__)


def _store(spark: SparkSession, df: DataFrame, table: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replaces the result table and returns it read back with the schema just written."""
    path = locations.result_path(spark, table)
    sinks.write_overwrite(df, path, partition_by)
    if partition_by:
        return spark.read.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _store_all(spark: SparkSession, tables: dict[str, Callable[[], DataFrame]]) -> dict[str, DataFrame]:
    """Builds and writes independent result tables as concurrent Spark jobs; returns each read back.

    Each value builds its table's DataFrame; building may itself run jobs
    (ranking checkpoints), so it happens inside the worker as well.
    """
    with ThreadPoolExecutor(max_workers=min(8, len(tables))) as pool:
        futures = {name: pool.submit(lambda n=name, b=build: _store(spark, b(), n)) for name, build in tables.items()}
        return {name: f.result() for name, f in futures.items()}


def _delete_own_folder(spark: SparkSession, path: str) -> None:
    """Removes a staging folder this run created (never a path from arguments or settings)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def token_value_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value change per token, replacing the value-change table."""
    changes = valuation.token_value_change(read_transfers(spark, tables_dir))
    return _store(spark, changes, "full_nft_value_propositions")


def collection_price_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average, mean and variance of transfer wei per collection label, as three tables."""
    info = catalog.collection_info(tok.canonical_tokens(read_token_raw(spark, tables_dir)))
    stats = pricing.collection_price_stats(read_transfers(spark, tables_dir), info)
    stored = _store(spark, stats, "nft_collection_price_stats")
    keys = ["collection_address", "collection_name", "collection_symbol"]
    _store_all(spark, {
        "full_nft_collections_avg_price": lambda: stored.select(*keys, "avg_price"),
        "full_nft_collections_mean_price": lambda: stored.select(*keys, "mean_price"),
        "full_nft_collections_variance_price": lambda: stored.select(*keys, "variance"),
    })
    return stored


def top_traders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transfers per buying and per selling wallet with alias, as two tables."""
    both = _store(spark, traders.top_traders(read_transfers(spark, tables_dir)), "wallet_trade_counts")
    _store_all(spark, {
        "full_buyers_trades_count": lambda: both.where(F.col("role") == "buyer").select(
            F.col("address").alias("buyer_address"), "count", F.col("alias").alias("buyer_name")),
        "full_sellers_trades_count": lambda: both.where(F.col("role") == "seller").select(
            F.col("address").alias("seller_address"), "count", F.col("alias").alias("seller_name")),
    })
    return both


def trade_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transfers per token and per collection, as a collection table and a token table."""
    t = _store(spark, trends.trade_trends(read_transfers(spark, tables_dir)), "token_and_collection_trades")
    _store_all(spark, {
        "full_trades_by_collection": lambda: t.select("nft_address", F.col("collection_count").alias("count"))
        .dropDuplicates(["nft_address"]),
        "full_token_trades_by_collection": lambda: t.select("nft_address", "token_id", F.col("token_count").alias("count")),
    })
    return t


def mint_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top minters with alias, plus minted-collection, contract-type and type-per-collection tables."""
    # Four tables read the same four token columns: parse the documents once.
    tokens = tok.canonical_tokens(read_token_raw(spark, tables_dir)).select(
        "nft_address", "name", "contract_type", "minter_address").persist()
    try:
        tokens.count()
        stored = _store_all(spark, {
            "full_top_minters": lambda: catalog.top_minters(tokens),
            "full_top_minted_collections": lambda: catalog.top_minted_collections(tokens),
            "full_contract_type_count": lambda: catalog.contract_type_counts(tokens),
            "full_contract_types_in_collection": lambda: catalog.collection_contract_types(tokens),
        })
    finally:
        tokens.unpersist()
    return stored["full_top_minters"]


def buyer_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact wei and ether bought per wallet, replacing the previous table."""
    return _store(spark, traders.wallet_volume(read_transfers(spark, tables_dir), "buyer"),
                  "total_transferred_by_buyers")


def seller_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact wei and ether sold per wallet, replacing the previous table."""
    return _store(spark, traders.wallet_volume(read_transfers(spark, tables_dir), "seller"),
                  "total_transferred_by_sellers")


def collection_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name, symbol and token count per collection label."""
    tokens = tok.canonical_tokens(read_token_raw(spark, tables_dir))
    return _store(spark, catalog.collection_info(tokens), "nft_collection_info")


def collection_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens per (address, name, symbol) over strictly parsed tokens, with a 20-row preview."""
    strict = tok.parse_tokens_strict(read_token_raw(spark, tables_dir))
    counts = _store(spark, catalog.collection_info(strict), "nft_collection_token_count")
    preview = counts.orderBy(F.col("count").desc(), "nft_address", "name", "symbol").limit(20).collect()
    for row in preview:
        log.info("token count %s", row.asDict())
    return counts


def load_tokens_strict(spark: SparkSession, tables_dir: str, batch_size: int = 5000) -> DataFrame:
    """Strictly parsed tokens written to the token table; rejected documents are skipped.

    When the session names a database (``spark.nftlake.jdbc.url``), the
    rows are inserted through JDBC in batches of ``batch_size``, one
    connection per partition; otherwise they replace a Parquet table.
    """
    parsed = tok.parse_tokens_strict(read_token_raw(spark, tables_dir))
    url = spark.conf.get("spark.nftlake.jdbc.url", None)
    if url:
        sinks.write_jdbc(parsed, url, "nft_contract_entity", mode="overwrite", batch_size=batch_size)
        return sinks.read_jdbc(spark, url, "nft_contract_entity")
    return _store(spark, parsed, "nft_contract_entity")


def load_tokens_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ASCII-cleaned tokens, one per key, appended only when new; bad rows quarantined."""
    accepted, quarantined = tok.parse_tokens_lenient(read_token_raw(spark, tables_dir))
    tag = locations.source_tag(tables_dir)
    target = locations.result_path(spark, f"parsed_tokens/{tag}")
    qpath = locations.result_path(spark, f"parsed_tokens_quarantine/{tag}")
    sinks.write_overwrite(quarantined, qpath)
    if _path_exists(spark, target):
        existing = spark.read.parquet(target)
        fresh = ingest.insert_ignore(existing, accepted, tok.TOKEN_KEY)
        # Materialise the new rows first: the anti-join reads the table being appended to.
        staged = locations.fresh_folder(locations.result_path(spark, "parsed_tokens_staging"), tag)
        sinks.write_overwrite(fresh, staged)
        sinks.write_append(spark.read.parquet(staged), target)
        _delete_own_folder(spark, staged)
    else:
        sinks.write_append(accepted, target)
    return spark.read.parquet(target)


def quarantine_token_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels every raw token row; rejected rows are appended with payload, reason and the id of the run."""
    labelled = tok.quarantine_token_documents(read_token_raw(spark, tables_dir))
    stored = _store(spark, labelled, f"token_document_review/{locations.source_tag(tables_dir)}")
    rejected = stored.where(F.col("reason").isNotNull()).withColumn("run_id", F.lit(uuid.uuid4().hex))
    sinks.write_append(rejected, locations.result_path(spark, f"token_quarantine/{locations.source_tag(tables_dir)}"))
    return stored


def dedupe_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One transfer per event key; rows with an incomplete key are quarantined."""
    t = read_transfers(spark, tables_dir)
    key = ingest.TRANSFER_KEY
    complete = F.col(key[0]).isNotNull()
    for k in key[1:]:
        complete = complete & F.col(k).isNotNull()
    sinks.write_overwrite(t.where(~complete), locations.result_path(spark, "transfer_quarantine"))
    rest = [c for c in TRANSFER_COLUMNS if c not in key]
    one = t.where(complete).groupBy(*key).agg(F.min(F.struct(*rest)).alias("r"))
    deduped = one.select(*key, *[F.col("r." + c).alias(c) for c in rest]).select(*TRANSFER_COLUMNS)
    return _store(spark, deduped, "nft_transfers_deduplicated")


def write_transfers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transfers stored by UTC month of block time, each file sorted by collection and chain order.

    Rows are range-partitioned on (month, collection, chain order), so a
    busy month is spread over several tasks and files instead of one.
    """
    t = read_transfers(spark, tables_dir)
    m = t.withColumn("month", F.coalesce(utc_month_label("block_timestamp"), F.lit("__none__")))
    order = ["month", "nft_address", "block_timestamp", "block_number", "transaction_index", "log_index"]
    laid = ranking.cluster_sorted(m, order, [F.col(c) for c in order])
    path = locations.result_path(spark, "nft_transfers_by_month")
    sinks.write_overwrite(laid, path, ["month"])
    return spark.read.parquet(path).select(*TRANSFER_COLUMNS, "month")


def export_report_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buyer totals exported as CSV with a Title Case header and read back with a declared schema."""
    t = read_transfers(spark, tables_dir).where(F.col("to_address").isNotNull())
    report = t.groupBy(F.col("to_address").alias("buyer_address")).agg(
        F.try_sum(to_wei("value")).cast("decimal(38,0)").alias("total_value"))
    path = locations.result_path(spark, f"buyer_volume_csv/{locations.source_tag(tables_dir)}")
    files.write_report_csv(report, path, ["Buyer Address", "Total Value"])
    back = files.read_report_csv(spark, path, "`Buyer Address` string, `Total Value` decimal(38,0)")
    return back.toDF("buyer_address", "total_value")


def token_extract_slice(spark: SparkSession, tables_dir: str, offset: int = 1000, n: int = 500) -> DataFrame:
    """Rows ``offset+1..offset+n`` of valid raw token rows in token-key order."""
    valid = tok.valid_token_json(read_token_raw(spark, tables_dir))
    order = [F.col(c).asc_nulls_first() for c in tok.RAW_COLUMNS]
    s = ranking.ordered_slice(valid, order, offset, n, "position")
    return s.select("position", *tok.RAW_COLUMNS)


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives every landed page as JSON per feed into a new folder and replays it."""
    path = locations.fresh_folder(locations.result_path(spark, "page_archive"), "run")
    files.archive_pages(read_api_pages(spark, tables_dir), path)
    return files.read_archived_pages(spark, path)


def market_event_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every transfer event once with its kind and, for sales, marketplace and price; replaces the ledger table."""
    ledger = history.market_event_ledger(read_transfers(spark, tables_dir), read_trade_raw(spark, tables_dir))
    return _store(spark, ledger, "market_event_ledger")


def load_collection_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collection-list lines to unfinished crawl progress rows; unreadable lines quarantined."""
    # 2023-03-01 00:00:00 UTC, the crawl's start.
    as_of = F.timestamp_seconds(F.lit(1_677_628_800))
    progress, bad = ingest.collection_list_progress(read_collection_list(spark, tables_dir), as_of)
    sinks.write_overwrite(bad, locations.result_path(spark, "collection_list_quarantine"))
    return _store(spark, progress, "crawl_progress_seeded")


def update_crawl_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crawl state after the landed pages, written as a new progress snapshot."""
    updated = ingest.update_progress(read_crawl_progress(spark, tables_dir), read_api_pages(spark, tables_dir))
    path = locations.fresh_folder(locations.result_path(spark, "crawl_progress_snapshots"), "snapshot")
    sinks.write_overwrite(updated, path)
    return spark.read.parquet(path)


def claim_collections(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Marks the first ``k`` pending collections of each feed in progress; writes the snapshot."""
    claimed = ingest.claim_collections(read_crawl_progress(spark, tables_dir), k)
    path = locations.fresh_folder(locations.result_path(spark, "crawl_progress_snapshots"), "claim")
    sinks.write_overwrite(claimed, path)
    return spark.read.parquet(path)


def pending_collections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The work list of each feed in crawler order."""
    return ingest.pending_collections(read_crawl_progress(spark, tables_dir))


def flatten_contract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One raw token row per item of each landed token page."""
    return ingest.flatten_contract_pages(read_api_pages(spark, tables_dir))


def flatten_transfer_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed transfer rows, block time parsed, from landed transfer pages."""
    return ingest.flatten_transfer_pages(read_api_pages(spark, tables_dir))


def explode_trade_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token of each sale on landed trade pages."""
    return ingest.explode_trade_tokens(read_api_pages(spark, tables_dir))


def refresh_dashboard_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recomputes every dashboard sheet in one run and writes one table per sheet.

    The canonical token set and the token value changes feed several sheets,
    so each is written once to a staging table and read back, instead of
    being recomputed per sheet. Returns one row per sheet with its row count.
    """
    from nftlake.operators import reports

    transfers = read_transfers(spark, tables_dir)
    staged_tokens = _store(spark, tok.canonical_tokens(read_token_raw(spark, tables_dir)).select(
        "nft_address", "token_address", "token_id", "name", "symbol", "contract_type", "minter_address"),
        "dashboard_staging/tokens")
    staged_changes = _store(spark, valuation.token_value_change(transfers), "dashboard_staging/value_changes")
    info = catalog.collection_info(staged_tokens)
    sheets = {
        "report_top_buyers": lambda: traders.ranked_wallets(transfers, "buyer"),
        "report_top_sellers": lambda: traders.ranked_wallets(transfers, "seller"),
        "report_avg_price_by_symbol": lambda: reports.avg_price_by_symbol(transfers, info),
        "report_top_minted": lambda: catalog.minted_per_name(staged_tokens),
        "report_top_traded": lambda: reports.top_traded(transfers, staged_tokens),
        "report_collection_gain": lambda: reports.collection_gain(staged_changes, staged_tokens),
        "report_token_counts": lambda: catalog.token_counts_at_least(staged_tokens, 100),
        "report_buyers": lambda: traders.collection_buyers(transfers),
        "report_sellers": lambda: traders.collection_sellers(transfers),
        "report_popular_collections": lambda: reports.popular_collections(transfers, staged_tokens),
    }
    stored = _store_all(spark, {f"dashboard/{name}": build for name, build in sheets.items()})
    stored["dashboard/report_gain_distribution"] = _store(
        spark, reports.gain_distribution(stored["dashboard/report_collection_gain"]), "dashboard/report_gain_distribution")
    counts = [(name.split("/", 1)[1], df.count()) for name, df in stored.items()]
    return spark.createDataFrame(counts, "sheet string, rows bigint")


def wallet_annual_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly statement of each wallet's tokens at cost, replacing the previous table."""
    return _store(spark, statements.wallet_annual_statement(read_transfers(spark, tables_dir)), "wallet_annual_statement")


def sale_price_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each paid transfer with what was known before it, replacing the previous feature table."""
    return _store(spark, features.sale_price_features(read_transfers(spark, tables_dir)), "sale_price_features")


def consolidate_raw_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrites the three raw tables with one address per collection and each item once; reports what changed."""
    reports = []
    for name, keys in consolidate.ITEM_KEYS.items():
        raw = read_table(spark, tables_dir, name)
        kept = _store(spark, consolidate.one_row_per_item(raw, keys), f"consolidated/{name}.parquet")
        reports.append(consolidate.consolidation_report(raw, kept).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, reports)
