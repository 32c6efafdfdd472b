"""Streaming page ingestion against DuckDB, item documents compared as parsed JSON."""

import os

import pytest

from nftlake.streaming import ingest as ingest_stream
from tests.compare import duck, same_rows
from tests.test_page_flattening import ITEMS, parsed_last, s, whole

TOKENS = f"""
WITH items AS (
  SELECT lower(nft_address) AS nft_address, fetched_at, item FROM ({ITEMS.format(feed='tokens')})
  WHERE json_type(item) = 'OBJECT'
), keyed AS (
  SELECT nft_address, {s('token_address')} AS token_address, {s('token_id')} AS token_id, fetched_at, item::VARCHAR AS item_text
  FROM items
), good AS (SELECT * FROM keyed WHERE token_address IS NOT NULL AND token_id IS NOT NULL),
best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY nft_address, token_address, token_id ORDER BY fetched_at, item_text) AS r FROM good)
  WHERE r = 1
)
SELECT nft_address, token_address, token_id, date_trunc('second', fetched_at) AS insert_date, item_text AS json_data FROM best
WHERE NOT EXISTS (SELECT 1 FROM nft_token_raw t WHERE lower(t.nft_address) = best.nft_address
                  AND t.token_address = best.token_address AND t.token_id = best.token_id)
"""

TRADES = f"""
WITH items AS (
  SELECT lower(nft_address) AS nft_address, fetched_at, item FROM ({ITEMS.format(feed='trades')})
  WHERE json_type(item) = 'OBJECT' AND {s('transaction_hash')} IS NOT NULL
), rows AS (
  SELECT nft_address, {s('transaction_hash')} AS transaction_hash, fetched_at, item::VARCHAR AS item_text,
         unnest(CASE WHEN json_type(item, '$.token_ids') = 'ARRAY' THEN json_extract(item, '$.token_ids[*]') ELSE [] END) AS t
  FROM items
), keyed AS (
  SELECT nft_address, transaction_hash, CASE WHEN json_type(t) = 'VARCHAR' THEN json_extract_string(t, '$') ELSE t::VARCHAR END AS token_id,
         fetched_at, item_text FROM rows
), best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY nft_address, transaction_hash, token_id ORDER BY fetched_at, item_text) AS r FROM keyed)
  WHERE r = 1
)
SELECT nft_address, transaction_hash, token_id, item_text AS json_data FROM best
WHERE NOT EXISTS (SELECT 1 FROM nft_trade_raw t WHERE lower(t.nft_address) = best.nft_address
                  AND t.transaction_hash = best.transaction_hash AND t.token_id IS NOT DISTINCT FROM best.token_id)
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", [(ingest_stream.ingest_token_pages, TOKENS), (ingest_stream.ingest_trade_pages, TRADES)])
def test_ingestion_matches_duckdb(spark, data_root, folder, fn, sql):
    tables = os.path.join(data_root, folder)
    got = parsed_last(fn(spark, tables).collect())
    want = parsed_last(duck(tables).sql(sql).fetchall())
    ok, why = same_rows(got, want)
    assert ok, why


def _transfer_rows():
    from tests.test_page_flattening import TRANSFER

    body = TRANSFER.split("FROM (", 1)
    select = body[0].replace("SELECT nft_address,", "SELECT lower(nft_address) AS nft_address, fetched_at, json_type(item) AS kind,", 1)
    return select + "FROM (" + body[1]


TRANSFERS = f"""
WITH rows AS ({_transfer_rows()}),
good AS (
  SELECT * FROM rows WHERE kind = 'OBJECT' AND block_timestamp IS NOT NULL AND transaction_hash IS NOT NULL
    AND log_index IS NOT NULL AND token_id IS NOT NULL
), best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY nft_address, transaction_hash, log_index, token_id
                                              ORDER BY fetched_at, json_data) AS r FROM good) WHERE r = 1
)
SELECT nft_address, block_number, block_timestamp, block_hash, transaction_hash, transaction_index, log_index, value,
       contract_type, transaction_type, token_address, token_id, from_address, to_address, amount, verified, operator, json_data
FROM best
WHERE NOT EXISTS (SELECT 1 FROM nft_transfers t WHERE lower(t.nft_address) = best.nft_address
                  AND t.transaction_hash = best.transaction_hash AND t.log_index = best.log_index AND t.token_id = best.token_id)
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_transfer_ingestion_matches_duckdb(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    got = parsed_last(ingest_stream.ingest_transfer_pages(spark, tables).collect())
    want = parsed_last(duck(tables).sql(TRANSFERS).fetchall())
    ok, why = same_rows(got, want)
    assert ok, why
