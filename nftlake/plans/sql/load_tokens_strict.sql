-- Token documents holding all twelve keys, values as text; updated_at is always NULL.
SELECT nft_address, CASE WHEN json_type(json_data, '$.token_hash') = 'VARCHAR' THEN json_extract_string(json_data, '$.token_hash') WHEN json_type(json_data, '$.token_hash') = 'NULL' OR json_type(json_data, '$.token_hash') IS NULL THEN NULL ELSE json_extract(json_data, '$.token_hash')::VARCHAR END AS token_hash, CASE WHEN json_type(json_data, '$.token_address') = 'VARCHAR' THEN json_extract_string(json_data, '$.token_address') WHEN json_type(json_data, '$.token_address') = 'NULL' OR json_type(json_data, '$.token_address') IS NULL THEN NULL ELSE json_extract(json_data, '$.token_address')::VARCHAR END AS token_address, CASE WHEN json_type(json_data, '$.token_id') = 'VARCHAR' THEN json_extract_string(json_data, '$.token_id') WHEN json_type(json_data, '$.token_id') = 'NULL' OR json_type(json_data, '$.token_id') IS NULL THEN NULL ELSE json_extract(json_data, '$.token_id')::VARCHAR END AS token_id, CASE WHEN json_type(json_data, '$.block_number_minted') = 'VARCHAR' THEN json_extract_string(json_data, '$.block_number_minted') WHEN json_type(json_data, '$.block_number_minted') = 'NULL' OR json_type(json_data, '$.block_number_minted') IS NULL THEN NULL ELSE json_extract(json_data, '$.block_number_minted')::VARCHAR END AS block_number_minted, CASE WHEN json_type(json_data, '$.amount') = 'VARCHAR' THEN json_extract_string(json_data, '$.amount') WHEN json_type(json_data, '$.amount') = 'NULL' OR json_type(json_data, '$.amount') IS NULL THEN NULL ELSE json_extract(json_data, '$.amount')::VARCHAR END AS amount, CASE WHEN json_type(json_data, '$.contract_type') = 'VARCHAR' THEN json_extract_string(json_data, '$.contract_type') WHEN json_type(json_data, '$.contract_type') = 'NULL' OR json_type(json_data, '$.contract_type') IS NULL THEN NULL ELSE json_extract(json_data, '$.contract_type')::VARCHAR END AS contract_type, CASE WHEN json_type(json_data, '$.name') = 'VARCHAR' THEN json_extract_string(json_data, '$.name') WHEN json_type(json_data, '$.name') = 'NULL' OR json_type(json_data, '$.name') IS NULL THEN NULL ELSE json_extract(json_data, '$.name')::VARCHAR END AS name, CASE WHEN json_type(json_data, '$.symbol') = 'VARCHAR' THEN json_extract_string(json_data, '$.symbol') WHEN json_type(json_data, '$.symbol') = 'NULL' OR json_type(json_data, '$.symbol') IS NULL THEN NULL ELSE json_extract(json_data, '$.symbol')::VARCHAR END AS symbol, CASE WHEN json_type(json_data, '$.token_uri') = 'VARCHAR' THEN json_extract_string(json_data, '$.token_uri') WHEN json_type(json_data, '$.token_uri') = 'NULL' OR json_type(json_data, '$.token_uri') IS NULL THEN NULL ELSE json_extract(json_data, '$.token_uri')::VARCHAR END AS token_uri, CASE WHEN json_type(json_data, '$.last_token_uri_sync') = 'VARCHAR' THEN json_extract_string(json_data, '$.last_token_uri_sync') WHEN json_type(json_data, '$.last_token_uri_sync') = 'NULL' OR json_type(json_data, '$.last_token_uri_sync') IS NULL THEN NULL ELSE json_extract(json_data, '$.last_token_uri_sync')::VARCHAR END AS last_token_uri_sync, CASE WHEN json_type(json_data, '$.last_metadata_sync') = 'VARCHAR' THEN json_extract_string(json_data, '$.last_metadata_sync') WHEN json_type(json_data, '$.last_metadata_sync') = 'NULL' OR json_type(json_data, '$.last_metadata_sync') IS NULL THEN NULL ELSE json_extract(json_data, '$.last_metadata_sync')::VARCHAR END AS last_metadata_sync, CASE WHEN json_type(json_data, '$.minter_address') = 'VARCHAR' THEN json_extract_string(json_data, '$.minter_address') WHEN json_type(json_data, '$.minter_address') = 'NULL' OR json_type(json_data, '$.minter_address') IS NULL THEN NULL ELSE json_extract(json_data, '$.minter_address')::VARCHAR END AS minter_address, CAST(NULL AS VARCHAR) AS updated_at
FROM (SELECT * FROM nft_token_raw WHERE json_valid(json_data)) v WHERE json_type(v.json_data::JSON) = 'OBJECT'  AND json_extract(json_data, '$.token_hash') IS NOT NULL AND json_extract(json_data, '$.token_address') IS NOT NULL AND json_extract(json_data, '$.token_id') IS NOT NULL AND json_extract(json_data, '$.block_number_minted') IS NOT NULL AND json_extract(json_data, '$.amount') IS NOT NULL AND json_extract(json_data, '$.contract_type') IS NOT NULL AND json_extract(json_data, '$.name') IS NOT NULL AND json_extract(json_data, '$.symbol') IS NOT NULL AND json_extract(json_data, '$.token_uri') IS NOT NULL AND json_extract(json_data, '$.last_token_uri_sync') IS NOT NULL AND json_extract(json_data, '$.last_metadata_sync') IS NOT NULL AND json_extract(json_data, '$.minter_address') IS NOT NULL
