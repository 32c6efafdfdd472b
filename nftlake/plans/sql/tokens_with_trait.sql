-- Tokens with a Background attribute whose value is gold.
WITH v AS (SELECT * FROM nft_token_raw WHERE json_valid(json_data)),
a AS (SELECT nft_address, token_address, token_id, unnest(json_extract(json_data, '$.normalized_metadata.attributes[*]')) AS e FROM v)
SELECT DISTINCT nft_address, token_address, token_id FROM a
WHERE json_extract_string(e, '$.trait_type') = 'Background' AND json_type(e, '$.trait_type') = 'VARCHAR'
  AND (CASE WHEN json_type(e, '$.value') = 'VARCHAR' THEN json_extract_string(e, '$.value') ELSE json_extract(e, '$.value')::VARCHAR END) = 'gold'
