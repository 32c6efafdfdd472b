-- Box-plot statistics of the per-name gains.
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
), chain AS (
  SELECT nft_address, token_id, block_timestamp AS ts, block_number AS bn, transaction_index AS ti, log_index AS li,
         TRY_CAST(trim(value) AS DECIMAL(38,0)) AS wei
  FROM nft_transfers WHERE nft_address IS NOT NULL AND token_id IS NOT NULL AND block_timestamp IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY nft_address, token_id ORDER BY ts, bn NULLS FIRST, ti NULLS FIRST, li NULLS FIRST, wei NULLS FIRST) AS a,
            row_number() OVER (PARTITION BY nft_address, token_id ORDER BY ts DESC, bn DESC NULLS LAST, ti DESC NULLS LAST, li DESC NULLS LAST, wei DESC NULLS LAST) AS b
  FROM chain
), changes AS (
  SELECT nft_address, token_id, min(ts) AS first_timestamp, max(ts) AS last_timestamp,
         max(CASE WHEN a = 1 THEN wei END) AS first_transfer, max(CASE WHEN b = 1 THEN wei END) AS last_transfer,
         max(CASE WHEN b = 1 THEN wei END) - max(CASE WHEN a = 1 THEN wei END) AS difference
  FROM ranked GROUP BY nft_address, token_id
),
g AS (SELECT labels.name, CAST(sum(c.difference) AS DOUBLE) / 1e18 AS x
      FROM changes c LEFT JOIN labels ON c.nft_address = labels.nft_address GROUP BY labels.name),
v AS (SELECT x FROM g WHERE x IS NOT NULL),
q AS (SELECT count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3 FROM v),
b AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT b.n, b.q1, b.median, b.q3,
  (SELECT min(x) FROM v WHERE x >= b.lo) AS whisker_low,
  (SELECT max(x) FROM v WHERE x <= b.hi) AS whisker_high,
  (SELECT count(*) FROM v WHERE x < b.lo OR x > b.hi) AS outliers
FROM b
