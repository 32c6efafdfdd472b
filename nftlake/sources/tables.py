"""Readers for the stored tables.

A folder of tables holds one Parquet dataset per table, named
``<table>.parquet``. Every read declares its schema, so a file with extra or
reordered columns still gives the documented shape, and Catalyst pushes
filters and column pruning into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from nftlake.sources import schemas


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


def read_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "nft_transfers")


def read_token_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "nft_token_raw")


def read_trade_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "nft_trade_raw")


def read_api_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "api_pages")


def read_crawl_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "crawl_progress")


def read_collection_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "collection_list")
