-- Paid transfers far from their collection's log-price over the preceding 30 days.
WITH c AS (
  SELECT nft_address, transaction_hash, log_index, token_id, block_timestamp, TRY_CAST(trim(value) AS DECIMAL(38,0)) AS wei FROM nft_transfers
  WHERE block_timestamp IS NOT NULL AND TRY_CAST(trim(value) AS DECIMAL(38,0)) > 0
), s AS (
  SELECT *, ln(CAST(wei AS DOUBLE)) AS lnw,
    count(*) OVER w AS n, avg(ln(CAST(wei AS DOUBLE))) OVER w AS mean, stddev_pop(ln(CAST(wei AS DOUBLE))) OVER w AS sd
  FROM c WINDOW w AS (PARTITION BY nft_address ORDER BY epoch_us(block_timestamp) RANGE BETWEEN 2592000000000 PRECEDING AND 1 PRECEDING)
)
SELECT nft_address, transaction_hash, log_index, token_id, block_timestamp, wei,
       CASE WHEN sd <> 0 THEN (lnw - mean) / sd END AS z
FROM s WHERE n >= 10 AND abs(lnw - mean) > 3 * sd
