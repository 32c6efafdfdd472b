-- Tokens per collection and contract type, numbered in address order.
WITH tokens AS (
  SELECT nft_address, token_address, token_id, insert_date, json_data,
    CASE WHEN json_type(json_data::JSON, '$.name') = 'VARCHAR' THEN json_extract_string(json_data, '$.name') END AS name,
    CASE WHEN json_type(json_data::JSON, '$.symbol') = 'VARCHAR' THEN json_extract_string(json_data, '$.symbol') END AS symbol,
    CASE WHEN json_type(json_data::JSON, '$.contract_type') = 'VARCHAR' THEN json_extract_string(json_data, '$.contract_type') END AS contract_type,
    CASE WHEN json_type(json_data::JSON, '$.minter_address') = 'VARCHAR' THEN json_extract_string(json_data, '$.minter_address') END AS minter_address
  FROM (
    SELECT *, row_number() OVER (PARTITION BY nft_address, token_address, token_id ORDER BY insert_date, json_data) AS rn
    FROM (SELECT * FROM nft_token_raw WHERE json_valid(json_data))
    WHERE json_type(json_data::JSON) = 'OBJECT'
  ) WHERE rn = 1
), g AS (SELECT nft_address, contract_type, count(*) AS cnt FROM tokens GROUP BY 1, 2)
SELECT nft_address, contract_type, cnt,
  row_number() OVER (ORDER BY nft_address ASC NULLS LAST, contract_type ASC NULLS LAST, cnt DESC) AS row_num FROM g
