-- Each paid transfer with what earlier ones tell about its token, collection and buyer.
WITH sales AS (
  SELECT * FROM (
    SELECT nft_address, transaction_hash, log_index, token_id, block_timestamp, to_address, wei,
      row_number() OVER (PARTITION BY nft_address, transaction_hash, log_index, token_id ORDER BY json_data) AS copy
    FROM (SELECT *, TRY_CAST(trim(value) AS DECIMAL(38,0)) AS wei FROM nft_transfers)
    WHERE block_timestamp IS NOT NULL AND wei > 0)
  WHERE copy = 1
), token_past AS (
  SELECT s.nft_address, s.transaction_hash, s.log_index, s.token_id, e.wei AS last_wei, e.block_timestamp AS last_sold_at,
    row_number() OVER (PARTITION BY s.nft_address, s.transaction_hash, s.log_index, s.token_id
                       ORDER BY e.block_timestamp DESC NULLS LAST, e.wei DESC) AS place
  FROM sales s LEFT JOIN sales e ON e.nft_address IS NOT DISTINCT FROM s.nft_address
    AND e.token_id IS NOT DISTINCT FROM s.token_id AND e.block_timestamp < s.block_timestamp
), week AS (
  SELECT s.nft_address, s.transaction_hash, s.log_index, s.token_id, count(e.wei) AS week_sales, avg(e.wei::DOUBLE) AS week_avg_wei
  FROM sales s LEFT JOIN sales e ON e.nft_address IS NOT DISTINCT FROM s.nft_address
    AND e.block_timestamp < s.block_timestamp AND e.block_timestamp >= s.block_timestamp - INTERVAL 168 HOURS
  GROUP BY 1, 2, 3, 4
), buyer AS (
  SELECT s.nft_address, s.transaction_hash, s.log_index, s.token_id, count(e.wei) AS buyer_sales
  FROM sales s LEFT JOIN sales e ON e.to_address = s.to_address AND e.block_timestamp < s.block_timestamp
  GROUP BY 1, 2, 3, 4
)
SELECT s.nft_address, s.transaction_hash, s.log_index, s.token_id, s.block_timestamp, s.wei,
  t.last_wei, t.last_sold_at, w.week_sales, w.week_avg_wei, b.buyer_sales
FROM sales s
JOIN token_past t ON t.place = 1 AND (s.nft_address, s.transaction_hash, s.log_index, s.token_id)
  IS NOT DISTINCT FROM (t.nft_address, t.transaction_hash, t.log_index, t.token_id)
JOIN week w ON (s.nft_address, s.transaction_hash, s.log_index, s.token_id)
  IS NOT DISTINCT FROM (w.nft_address, w.transaction_hash, w.log_index, w.token_id)
JOIN buyer b ON (s.nft_address, s.transaction_hash, s.log_index, s.token_id)
  IS NOT DISTINCT FROM (b.nft_address, b.transaction_hash, b.log_index, b.token_id)
