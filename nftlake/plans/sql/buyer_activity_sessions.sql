-- Purchase sessions per buyer, split at gaps over 30 minutes.
WITH t AS (SELECT to_address, block_timestamp AS ts, TRY_CAST(trim(value) AS DECIMAL(38,0)) AS wei FROM nft_transfers WHERE to_address IS NOT NULL AND block_timestamp IS NOT NULL),
g AS (SELECT *, CASE WHEN epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY to_address ORDER BY ts)) <= 1800000000 THEN 0 ELSE 1 END AS brk FROM t),
s AS (SELECT *, sum(brk) OVER (PARTITION BY to_address ORDER BY ts, brk DESC ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT to_address AS buyer_address, min(ts) AS session_start, max(ts) AS session_end, count(*) AS transfers, sum(wei) AS total_value
FROM s GROUP BY to_address, sid
