"""Declared schemas for every stored table. Nothing is inferred."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    LongType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(spec: str) -> StructType:
    kinds = {"string": StringType(), "bigint": LongType(), "int": IntegerType(),
             "timestamp": TimestampType(), "boolean": BooleanType()}
    fields = []
    for part in spec.split(","):
        name, kind = part.split()
        fields.append(StructField(name, kinds[kind], True))
    return StructType(fields)


TRANSFERS = _struct(
    "nft_address string, block_number bigint, block_timestamp timestamp, block_hash string, "
    "transaction_hash string, transaction_index bigint, log_index bigint, value string, "
    "contract_type string, transaction_type string, token_address string, token_id string, "
    "from_address string, to_address string, amount string, verified int, operator string, "
    "json_data string"
)
TRANSFER_COLUMNS = TRANSFERS.fieldNames()

TOKEN_RAW = _struct(
    "nft_address string, token_address string, token_id string, insert_date timestamp, json_data string"
)
TRADE_RAW = _struct("nft_address string, transaction_hash string, token_id string, json_data string")
API_PAGES = _struct("feed string, nft_address string, fetched_at timestamp, body string")
CRAWL_PROGRESS = _struct(
    "feed string, nft_address string, total_token_ids bigint, total_processed bigint, "
    "timestamp timestamp, api_total bigint, api_page bigint, api_page_size bigint, "
    "api_cursor string, fully_processed boolean, in_progress boolean"
)
PROGRESS_COLUMNS = CRAWL_PROGRESS.fieldNames()
COLLECTION_LIST = _struct("line string")

# Parsed token rows; ``updated_at`` is only present in the strict and nullable parses.
TOKEN_FIELDS = [
    "token_hash", "token_address", "token_id", "block_number_minted", "amount", "contract_type",
    "name", "symbol", "token_uri", "last_token_uri_sync", "last_metadata_sync", "minter_address",
]

PAGE_ENVELOPE = StructType([
    StructField("total", LongType()),
    StructField("page", LongType()),
    StructField("page_size", LongType()),
    StructField("cursor", StringType()),
    StructField("result", ArrayType(StringType())),
])

TABLES = {
    "nft_transfers": TRANSFERS,
    "nft_token_raw": TOKEN_RAW,
    "nft_trade_raw": TRADE_RAW,
    "api_pages": API_PAGES,
    "crawl_progress": CRAWL_PROGRESS,
    "collection_list": COLLECTION_LIST,
}
