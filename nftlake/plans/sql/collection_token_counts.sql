-- Strictly parsed tokens per collection address, name and symbol.
WITH v AS (SELECT * FROM (SELECT * FROM nft_token_raw WHERE json_valid(json_data)) WHERE json_type(json_data::JSON) = 'OBJECT'),
strict AS (
  SELECT nft_address,
    CASE WHEN json_type(json_data::JSON, '$.name') = 'VARCHAR' THEN json_extract_string(json_data, '$.name')
         WHEN json_type(json_data::JSON, '$.name') = 'NULL' THEN NULL ELSE json_extract(json_data, '$.name')::VARCHAR END AS name,
    CASE WHEN json_type(json_data::JSON, '$.symbol') = 'VARCHAR' THEN json_extract_string(json_data, '$.symbol')
         WHEN json_type(json_data::JSON, '$.symbol') = 'NULL' THEN NULL ELSE json_extract(json_data, '$.symbol')::VARCHAR END AS symbol
  FROM v
  WHERE json_extract(json_data, '$.token_hash') IS NOT NULL AND json_extract(json_data, '$.token_address') IS NOT NULL
    AND json_extract(json_data, '$.token_id') IS NOT NULL AND json_extract(json_data, '$.block_number_minted') IS NOT NULL
    AND json_extract(json_data, '$.amount') IS NOT NULL AND json_extract(json_data, '$.contract_type') IS NOT NULL
    AND json_extract(json_data, '$.name') IS NOT NULL AND json_extract(json_data, '$.symbol') IS NOT NULL
    AND json_extract(json_data, '$.token_uri') IS NOT NULL AND json_extract(json_data, '$.last_token_uri_sync') IS NOT NULL
    AND json_extract(json_data, '$.last_metadata_sync') IS NOT NULL AND json_extract(json_data, '$.minter_address') IS NOT NULL
)
SELECT nft_address, name, symbol, count(*) AS count FROM strict GROUP BY nft_address, name, symbol
