-- Sale documents as typed trade rows.
SELECT nft_address, token_id,
  CASE WHEN json_type(json_data, '$.transaction_hash') = 'VARCHAR' THEN json_extract_string(json_data, '$.transaction_hash') WHEN json_type(json_data, '$.transaction_hash') = 'NULL' OR json_type(json_data, '$.transaction_hash') IS NULL THEN NULL ELSE json_extract(json_data, '$.transaction_hash')::VARCHAR END AS transaction_hash,
  CASE WHEN json_type(json_data, '$.transaction_index') = 'VARCHAR' AND regexp_full_match(json_extract_string(json_data, '$.transaction_index'), '[0-9]+') THEN TRY_CAST(json_extract_string(json_data, '$.transaction_index') AS BIGINT) WHEN json_type(json_data, '$.transaction_index') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(json_data, '$.transaction_index')::VARCHAR AS BIGINT) END AS transaction_index,
  CASE WHEN json_type(json_data, '$.token_ids') = 'ARRAY' THEN
    list_transform(json_extract(json_data, '$.token_ids[*]'), lambda x: CASE WHEN json_type(x) = 'VARCHAR' THEN json_extract_string(x, '$') WHEN json_type(x) = 'NULL' THEN NULL ELSE x::VARCHAR END) END AS token_ids,
  CASE WHEN json_type(json_data, '$.seller_address') = 'VARCHAR' THEN json_extract_string(json_data, '$.seller_address') WHEN json_type(json_data, '$.seller_address') = 'NULL' OR json_type(json_data, '$.seller_address') IS NULL THEN NULL ELSE json_extract(json_data, '$.seller_address')::VARCHAR END AS seller_address,
  CASE WHEN json_type(json_data, '$.buyer_address') = 'VARCHAR' THEN json_extract_string(json_data, '$.buyer_address') WHEN json_type(json_data, '$.buyer_address') = 'NULL' OR json_type(json_data, '$.buyer_address') IS NULL THEN NULL ELSE json_extract(json_data, '$.buyer_address')::VARCHAR END AS buyer_address,
  CASE WHEN json_type(json_data, '$.token_address') = 'VARCHAR' THEN json_extract_string(json_data, '$.token_address') WHEN json_type(json_data, '$.token_address') = 'NULL' OR json_type(json_data, '$.token_address') IS NULL THEN NULL ELSE json_extract(json_data, '$.token_address')::VARCHAR END AS token_address,
  CASE WHEN json_type(json_data, '$.marketplace_address') = 'VARCHAR' THEN json_extract_string(json_data, '$.marketplace_address') WHEN json_type(json_data, '$.marketplace_address') = 'NULL' OR json_type(json_data, '$.marketplace_address') IS NULL THEN NULL ELSE json_extract(json_data, '$.marketplace_address')::VARCHAR END AS marketplace_address,
  CASE WHEN regexp_full_match(coalesce(CASE WHEN json_type(json_data, '$.price') = 'VARCHAR' THEN json_extract_string(json_data, '$.price') WHEN json_type(json_data, '$.price') = 'NULL' OR json_type(json_data, '$.price') IS NULL THEN NULL ELSE json_extract(json_data, '$.price')::VARCHAR END, ''), '[0-9]{1,38}') THEN CAST(CASE WHEN json_type(json_data, '$.price') = 'VARCHAR' THEN json_extract_string(json_data, '$.price') WHEN json_type(json_data, '$.price') = 'NULL' OR json_type(json_data, '$.price') IS NULL THEN NULL ELSE json_extract(json_data, '$.price')::VARCHAR END AS DECIMAL(38,0)) END AS price,
  CASE WHEN json_type(json_data, '$.price_token_address') = 'VARCHAR' THEN json_extract_string(json_data, '$.price_token_address') WHEN json_type(json_data, '$.price_token_address') = 'NULL' OR json_type(json_data, '$.price_token_address') IS NULL THEN NULL ELSE json_extract(json_data, '$.price_token_address')::VARCHAR END AS price_token_address,
  CASE WHEN regexp_full_match(coalesce(CASE WHEN json_type(json_data, '$.block_timestamp') = 'VARCHAR' THEN json_extract_string(json_data, '$.block_timestamp') END, ''), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z')
       THEN try_strptime(CASE WHEN json_type(json_data, '$.block_timestamp') = 'VARCHAR' THEN json_extract_string(json_data, '$.block_timestamp') END, '%Y-%m-%dT%H:%M:%S.%gZ')::TIMESTAMPTZ END AS block_timestamp,
  CASE WHEN json_type(json_data, '$.block_number') = 'VARCHAR' AND regexp_full_match(json_extract_string(json_data, '$.block_number'), '[0-9]+') THEN TRY_CAST(json_extract_string(json_data, '$.block_number') AS BIGINT) WHEN json_type(json_data, '$.block_number') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(json_data, '$.block_number')::VARCHAR AS BIGINT) END AS block_number,
  CASE WHEN json_type(json_data, '$.block_hash') = 'VARCHAR' THEN json_extract_string(json_data, '$.block_hash') WHEN json_type(json_data, '$.block_hash') = 'NULL' OR json_type(json_data, '$.block_hash') IS NULL THEN NULL ELSE json_extract(json_data, '$.block_hash')::VARCHAR END AS block_hash
FROM (SELECT * FROM nft_trade_raw WHERE json_valid(json_data)) v WHERE json_type(v.json_data::JSON) = 'OBJECT'
