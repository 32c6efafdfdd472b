"""Page flattening against DuckDB, with item documents compared as parsed JSON."""

import json
import os

import pytest

from nftlake.operators import ingest
from nftlake.sources.tables import read_api_pages
from tests.compare import duck, same_rows

ITEMS = """
  SELECT nft_address, fetched_at, unnest(json_extract(body, '$.result[*]')) AS item
  FROM (SELECT * FROM api_pages WHERE json_valid(body)) v
  WHERE feed = '{feed}' AND json_type(v.body::JSON) = 'OBJECT' AND json_type(v.body, '$.result') = 'ARRAY'
"""


def s(key):
    return f"CASE WHEN json_type(item, '$.{key}') = 'VARCHAR' THEN json_extract_string(item, '$.{key}') END"


def whole(key):
    return (f"CASE WHEN json_type(item, '$.{key}') = 'VARCHAR' AND regexp_full_match(json_extract_string(item, '$.{key}'), '[0-9]+') "
            f"THEN TRY_CAST(json_extract_string(item, '$.{key}') AS BIGINT) "
            f"WHEN json_type(item, '$.{key}') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(item, '$.{key}')::VARCHAR AS BIGINT) END")


CONTRACT = f"""
SELECT nft_address, {s('token_address')} AS token_address, {s('token_id')} AS token_id,
       date_trunc('second', fetched_at) AS insert_date, item::VARCHAR AS json_data
FROM ({ITEMS.format(feed='tokens')})
"""

TRANSFER = f"""
SELECT nft_address, {whole('block_number')} AS block_number,
  CASE WHEN regexp_full_match(coalesce({s('block_timestamp')}, ''), '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}\\.\\d{{3}}Z')
       THEN try_strptime({s('block_timestamp')}, '%Y-%m-%dT%H:%M:%S.%gZ')::TIMESTAMPTZ END AS block_timestamp,
  {s('block_hash')} AS block_hash, {s('transaction_hash')} AS transaction_hash,
  {whole('transaction_index')} AS transaction_index, {whole('log_index')} AS log_index,
  {s('value')} AS value, {s('contract_type')} AS contract_type, {s('transaction_type')} AS transaction_type,
  {s('token_address')} AS token_address, {s('token_id')} AS token_id, {s('from_address')} AS from_address,
  {s('to_address')} AS to_address, {s('amount')} AS amount,
  CASE WHEN json_type(item, '$.verified') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(item, '$.verified')::VARCHAR AS INTEGER)
       WHEN json_type(item, '$.verified') = 'BOOLEAN' THEN CAST(json_extract(item, '$.verified')::VARCHAR = 'true' AS INTEGER)
       WHEN json_type(item, '$.verified') = 'VARCHAR' THEN TRY_CAST(json_extract_string(item, '$.verified') AS INTEGER) END AS verified,
  {s('operator')} AS operator, item::VARCHAR AS json_data
FROM ({ITEMS.format(feed='transfers')})
"""

TRADE = f"""
SELECT nft_address, transaction_hash,
  CASE WHEN json_type(t) = 'VARCHAR' THEN json_extract_string(t, '$') ELSE t::VARCHAR END AS token_id, json_data
FROM (
  SELECT nft_address, {s('transaction_hash')} AS transaction_hash, item::VARCHAR AS json_data,
         unnest(json_extract(item, '$.token_ids[*]')) AS t
  FROM ({ITEMS.format(feed='trades')})
  WHERE json_type(item, '$.token_ids') = 'ARRAY')
"""


def parsed_last(rows):
    return [tuple(r[:-1]) + (json.dumps(json.loads(r[-1]), sort_keys=True),) for r in rows]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("op,sql", [(ingest.flatten_contract_pages, CONTRACT), (ingest.flatten_transfer_pages, TRANSFER),
                                    (ingest.explode_trade_tokens, TRADE)])
def test_flattening_matches_duckdb(spark, data_root, folder, op, sql):
    tables = os.path.join(data_root, folder)
    got = parsed_last(op(read_api_pages(spark, tables)).collect())
    want = parsed_last(duck(tables).sql(sql).fetchall())
    ok, why = same_rows(got, want)
    assert ok, why
