-- Runs of two or three transfers returning a token to its first sender within 30 days.
WITH d AS (
  SELECT DISTINCT nft_address, token_id, transaction_hash, log_index, block_timestamp AS ts, block_number AS bn, transaction_index AS ti,
         from_address, to_address
  FROM nft_transfers WHERE nft_address IS NOT NULL AND token_id IS NOT NULL AND block_timestamp IS NOT NULL AND from_address IS NOT NULL AND to_address IS NOT NULL
),
n AS (SELECT nft_address, token_id, from_address, ts, lead(to_address, 1) OVER w AS to1, lead(ts, 1) OVER w AS ts1,
             lead(to_address, 2) OVER w AS to2, lead(ts, 2) OVER w AS ts2 FROM d WINDOW w AS (PARTITION BY nft_address, token_id ORDER BY ts, bn NULLS FIRST, ti NULLS FIRST, log_index NULLS FIRST, transaction_hash, from_address, to_address))
SELECT nft_address, token_id, from_address AS wallet, ts AS start_time, ts1 AS end_time, 2 AS hops FROM n
WHERE from_address = to1 AND from_address <> '0x0000000000000000000000000000000000000000' AND epoch_us(ts1) - epoch_us(ts) <= 2592000000000
UNION ALL
SELECT nft_address, token_id, from_address, ts, ts2, 3 FROM n
WHERE from_address = to2 AND from_address <> '0x0000000000000000000000000000000000000000' AND epoch_us(ts2) - epoch_us(ts) <= 2592000000000
