-- Spellings, rows before and after, and rows to fetch again, per raw table and collection.
SELECT 'nft_token_raw' AS table_name, address AS nft_address, count(DISTINCT coalesce(spelling, '')) AS spellings,
  count(*) AS rows_before, count(*) FILTER (place = 1) AS rows_after, count(*) FILTER (place = 1 AND NOT good) AS broken
FROM (
  SELECT *, row_number() OVER (PARTITION BY address, token_address, token_id ORDER BY good DESC) AS place
  FROM (SELECT *, nft_address AS spelling, lower(nft_address) AS address,
          coalesce(CASE WHEN json_valid(json_data) THEN json_type(json_data::JSON) = 'OBJECT' END, false) AS good FROM nft_token_raw))
GROUP BY address
UNION ALL
SELECT 'nft_transfers' AS table_name, address AS nft_address, count(DISTINCT coalesce(spelling, '')) AS spellings,
  count(*) AS rows_before, count(*) FILTER (place = 1) AS rows_after, count(*) FILTER (place = 1 AND NOT good) AS broken
FROM (
  SELECT *, row_number() OVER (PARTITION BY address, transaction_hash, log_index, token_id ORDER BY good DESC) AS place
  FROM (SELECT *, nft_address AS spelling, lower(nft_address) AS address,
          coalesce(CASE WHEN json_valid(json_data) THEN json_type(json_data::JSON) = 'OBJECT' END, false) AS good FROM nft_transfers))
GROUP BY address
UNION ALL
SELECT 'nft_trade_raw' AS table_name, address AS nft_address, count(DISTINCT coalesce(spelling, '')) AS spellings,
  count(*) AS rows_before, count(*) FILTER (place = 1) AS rows_after, count(*) FILTER (place = 1 AND NOT good) AS broken
FROM (
  SELECT *, row_number() OVER (PARTITION BY address, transaction_hash, token_id ORDER BY good DESC) AS place
  FROM (SELECT *, nft_address AS spelling, lower(nft_address) AS address,
          coalesce(CASE WHEN json_valid(json_data) THEN json_type(json_data::JSON) = 'OBJECT' END, false) AS good FROM nft_trade_raw))
GROUP BY address
