-- Sales, volume and share of the month's sales per marketplace and currency.
WITH sales AS (
  SELECT transaction_hash, min(json_data) AS json_data FROM nft_trade_raw WHERE json_valid(json_data) GROUP BY transaction_hash
), parsed AS (
  SELECT transaction_hash,
    CASE WHEN json_type(json_data, '$.token_address') = 'VARCHAR' THEN json_extract_string(json_data, '$.token_address') END AS token_address,
    CASE WHEN json_type(json_data, '$.price_token_address') = 'VARCHAR' THEN json_extract_string(json_data, '$.price_token_address') END AS price_token_address,
    CASE WHEN json_type(json_data, '$.marketplace_address') = 'VARCHAR' THEN json_extract_string(json_data, '$.marketplace_address') END AS marketplace_address,
    CASE WHEN regexp_full_match(coalesce(CASE WHEN json_type(json_data, '$.price') = 'VARCHAR' THEN json_extract_string(json_data, '$.price') WHEN json_type(json_data, '$.price') = 'NULL' THEN NULL ELSE json_extract(json_data, '$.price')::VARCHAR END, ''), '[0-9]{1,38}') THEN CAST(CASE WHEN json_type(json_data, '$.price') = 'VARCHAR' THEN json_extract_string(json_data, '$.price') WHEN json_type(json_data, '$.price') = 'NULL' THEN NULL ELSE json_extract(json_data, '$.price')::VARCHAR END AS DECIMAL(38,0)) END AS price,
    CASE WHEN json_type(json_data, '$.token_ids') = 'ARRAY' THEN json_array_length(json_data, '$.token_ids') END AS tokens,
    CASE WHEN regexp_full_match(coalesce(CASE WHEN json_type(json_data, '$.block_timestamp') = 'VARCHAR' THEN json_extract_string(json_data, '$.block_timestamp') END, ''), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z')
         THEN try_strptime(CASE WHEN json_type(json_data, '$.block_timestamp') = 'VARCHAR' THEN json_extract_string(json_data, '$.block_timestamp') END, '%Y-%m-%dT%H:%M:%S.%gZ') END AS block_timestamp
  FROM sales
),
g AS (SELECT date_trunc('month', block_timestamp) AS month, marketplace_address, price_token_address, count(*) AS sales, sum(price) AS volume
      FROM parsed WHERE block_timestamp IS NOT NULL GROUP BY 1, 2, 3)
SELECT month::TIMESTAMPTZ AS month, marketplace_address, price_token_address, sales, volume,
       CAST(sales AS DOUBLE) / sum(sales) OVER (PARTITION BY month) AS share FROM g
