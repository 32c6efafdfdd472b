-- Per collection label: mean wei (4 places, half up) and population variance of transfer wei.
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
), info AS (SELECT DISTINCT nft_address, name, symbol FROM tokens),
s AS (
  SELECT nft_address, count(TRY_CAST(trim(value) AS DECIMAL(38,0))) AS n, CAST(sum(TRY_CAST(trim(value) AS DECIMAL(38,0))) AS HUGEINT) AS total, var_pop(CAST(TRY_CAST(trim(value) AS DECIMAL(38,0)) AS DOUBLE)) AS variance
  FROM nft_transfers GROUP BY nft_address
), a AS (
  SELECT nft_address, variance,
    CASE WHEN n > 0 THEN CAST(sign(total) * ((2 * abs(total) * 10000 + n) // (2 * n)) AS DECIMAL(38,0)) * CAST(0.0001 AS DECIMAL(38,4)) END AS avg_price
  FROM s
)
SELECT info.nft_address AS collection_address, info.name AS collection_name, info.symbol AS collection_symbol,
       a.avg_price, a.avg_price AS mean_price, a.variance
FROM a JOIN info ON a.nft_address = info.nft_address
