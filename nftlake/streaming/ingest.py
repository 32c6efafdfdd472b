"""Incremental ingestion of landed API pages.

The landing folder is read as a file stream. Each micro-batch flattens its
pages, keeps the earliest copy of each item key, drops keys of the existing
table and writes the rest into its own ``batch_id=<n>`` folder. A key may
arrive again in a later batch; reading the folders back keeps its earliest
fetch, so the order of arrival does not matter. A replayed batch overwrites
its own folder, so restarts never add or lose rows. Bad pages and items go
to a quarantine folder. Each batch also writes the counters of its pages,
from which crawl progress is computed, every page number counting once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nftlake.operators import ingest as op
from nftlake.sources import locations
from nftlake.sources.sinks import write_overwrite
from nftlake.sources.schemas import API_PAGES, TOKEN_RAW, TRADE_RAW, TRANSFERS
from nftlake.sources.tables import read_crawl_progress, read_table
from nftlake.streaming.common import exists, read_stream, write_batch

FEEDS = {
    "tokens": ("nft_token_raw", TOKEN_RAW, op.new_token_rows, op.TOKEN_KEY),
    "transfers": ("nft_transfers", TRANSFERS, op.new_transfer_rows, op.TRANSFER_KEY),
    "trades": ("nft_trade_raw", TRADE_RAW, op.new_trade_rows, op.TRADE_KEY),
}


def ingest_pages(
    spark: SparkSession,
    tables_dir: str,
    feed: str,
    target: str,
    checkpoint: str,
    quarantine: str,
    progress_root: str,
) -> DataFrame:
    """Runs the ingestion stream for ``feed`` over the available pages and returns the appended rows."""
    table, schema, new_rows, keys = FEEDS[feed]
    stored = read_table(spark, tables_dir, table)

    def handle(pages: DataFrame, batch_id: int) -> None:
        mine = pages.where(F.col("feed") == F.lit(feed))
        fresh, bad = new_rows(mine, stored)
        write_batch(fresh, target, batch_id)
        write_batch(bad, quarantine, batch_id)
        write_batch(op.page_facts(mine), progress_root, batch_id)

    stream = read_stream(spark, tables_dir, "api_pages", API_PAGES)
    q = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle).trigger(availableNow=True)
    q.start().awaitTermination()
    if not exists(spark, target):
        return spark.createDataFrame([], schema)
    rows = spark.read.parquet(target).select(*schema.fieldNames(), "fetched_at")
    return op.first_per_key(rows, keys, ["fetched_at", "json_data"]).select(*schema.fieldNames())


def _ingest_run(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    """Continues the feed's ingestion from this source and writes the crawl progress that its pages lead to.

    The stream's checkpoint lies beside its rows, so that neither can be lost or replaced without the other.
    """
    root = locations.result_path(spark, f"ingest_{feed}/{locations.source_tag(tables_dir)}")
    rows = ingest_pages(spark, tables_dir, feed, f"{root}/rows", f"{root}/checkpoint", f"{root}/quarantine",
                        f"{root}/progress")
    write_overwrite(progress_after(spark, tables_dir, f"{root}/progress"), f"{root}/crawl_progress")
    return rows


def ingest_token_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingests token pages that landed since the last call; returns all raw token rows added so far."""
    return _ingest_run(spark, tables_dir, "tokens")


def ingest_transfer_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingests transfer pages that landed since the last call; returns all transfer events added so far."""
    return _ingest_run(spark, tables_dir, "transfers")


def ingest_trade_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingests trade pages that landed since the last call; returns all sale-token rows added so far."""
    return _ingest_run(spark, tables_dir, "trades")


def progress_after(spark: SparkSession, tables_dir: str, progress_root: str) -> DataFrame:
    """The stored crawl progress brought up to date with every page that ingestion has read."""
    progress = read_crawl_progress(spark, tables_dir)
    if not exists(spark, progress_root):
        return progress
    return op.progress_with_facts(progress, spark.read.parquet(progress_root))
