-- Transfer count per collection with one label.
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
), labels AS (
  SELECT nft_address, name, symbol FROM (
    SELECT nft_address, name, symbol, row_number() OVER (PARTITION BY nft_address ORDER BY count(*) DESC, name ASC NULLS LAST, symbol ASC NULLS LAST) AS r
    FROM tokens GROUP BY nft_address, name, symbol
  ) WHERE r = 1
)
SELECT c.nft_address, c.count, labels.name, labels.symbol
FROM (SELECT nft_address, count(*) AS count FROM nft_transfers GROUP BY nft_address) c
LEFT JOIN labels ON c.nft_address = labels.nft_address
