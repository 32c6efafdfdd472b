"""Table readers, result writers and file formats."""

from nftlake.sources.tables import (
    read_api_pages,
    read_collection_list,
    read_crawl_progress,
    read_table,
    read_token_raw,
    read_trade_raw,
    read_transfers,
    table_path,
)

__all__ = [
    "read_api_pages",
    "read_collection_list",
    "read_crawl_progress",
    "read_table",
    "read_token_raw",
    "read_trade_raw",
    "read_transfers",
    "table_path",
]
