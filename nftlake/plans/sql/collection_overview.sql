-- Per collection: label, token, transfer and mint counts and mean transfer wei.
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
),
tc AS (SELECT nft_address, count(*) AS token_count FROM tokens WHERE nft_address IS NOT NULL GROUP BY nft_address),
s AS (
  SELECT nft_address, count(*) AS trade_count,
    count(*) FILTER (WHERE from_address = '0x0000000000000000000000000000000000000000') AS mint_count,
    count(TRY_CAST(trim(value) AS DECIMAL(38,0))) AS n, CAST(sum(TRY_CAST(trim(value) AS DECIMAL(38,0))) AS HUGEINT) AS total
  FROM nft_transfers WHERE nft_address IS NOT NULL GROUP BY nft_address
), addrs AS (SELECT nft_address FROM tc UNION SELECT nft_address FROM s)
SELECT addrs.nft_address, labels.name, labels.symbol, coalesce(tc.token_count, 0) AS token_count,
  coalesce(s.trade_count, 0) AS trade_count, coalesce(s.mint_count, 0) AS mint_count,
  CASE WHEN s.n > 0 THEN CAST(sign(s.total) * ((2 * abs(s.total) * 10000 + s.n) // (2 * s.n)) AS DECIMAL(38,0)) * CAST(0.0001 AS DECIMAL(38,4)) END AS avg_price
FROM addrs LEFT JOIN tc ON addrs.nft_address = tc.nft_address LEFT JOIN s ON addrs.nft_address = s.nft_address
LEFT JOIN labels ON addrs.nft_address = labels.nft_address
