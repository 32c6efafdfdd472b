-- Per minter: summed value change of its tokens, labelled gain, loss or flat.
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
j AS (SELECT tokens.minter_address, c.difference FROM tokens JOIN changes c
      ON tokens.token_address = lower(c.nft_address) AND tokens.token_id = c.token_id WHERE c.difference IS NOT NULL)
SELECT minter_address, count(*) AS tokens, sum(difference) AS total,
  CASE WHEN sum(difference) > 0 THEN 'gain' WHEN sum(difference) < 0 THEN 'loss' ELSE 'flat' END AS outcome
FROM j GROUP BY minter_address
