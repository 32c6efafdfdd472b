-- Displayed fields that differ between consecutive documents of a token.
WITH v AS (SELECT *, json_data::JSON AS d FROM (SELECT * FROM nft_token_raw WHERE json_valid(json_data)) WHERE json_type(json_data::JSON) = 'OBJECT'),
f AS (
  SELECT nft_address, token_address, token_id, insert_date, json_data, u.field, u.value
  FROM v, unnest([{'field': 'name', 'value': CASE WHEN json_type(d, '$.name') = 'VARCHAR' THEN json_extract_string(d, '$.name') END},
    {'field': 'symbol', 'value': CASE WHEN json_type(d, '$.symbol') = 'VARCHAR' THEN json_extract_string(d, '$.symbol') END},
    {'field': 'token_uri', 'value': CASE WHEN json_type(d, '$.token_uri') = 'VARCHAR' THEN json_extract_string(d, '$.token_uri') END},
    {'field': 'minter_address', 'value': CASE WHEN json_type(d, '$.minter_address') = 'VARCHAR' THEN json_extract_string(d, '$.minter_address') END},
    {'field': 'token_name', 'value': CASE WHEN json_type(d, '$.normalized_metadata.name') = 'VARCHAR' THEN json_extract_string(d, '$.normalized_metadata.name') END},
    {'field': 'description', 'value': CASE WHEN json_type(d, '$.normalized_metadata.description') = 'VARCHAR' THEN json_extract_string(d, '$.normalized_metadata.description') END},
    {'field': 'image', 'value': CASE WHEN json_type(d, '$.normalized_metadata.image') = 'VARCHAR' THEN json_extract_string(d, '$.normalized_metadata.image') END}]) AS t(u)
), o AS (
  SELECT *, lag(value) OVER w AS old_value, row_number() OVER w AS n FROM f
  WINDOW w AS (PARTITION BY nft_address, token_address, token_id, field ORDER BY insert_date, json_data)
)
SELECT nft_address, token_address, token_id, field, insert_date AS changed_at, old_value, value AS new_value
FROM o WHERE n > 1 AND old_value IS DISTINCT FROM value
