-- Buyers of each first-purchase month who buy in each later month.
WITH p AS (
  SELECT DISTINCT to_address AS w, year(t) * 12 + month(t) - 1 AS m
  FROM (SELECT to_address, make_timestamp(epoch_us(block_timestamp)) AS t FROM nft_transfers
        WHERE block_timestamp IS NOT NULL AND to_address <> '0x0000000000000000000000000000000000000000')
), c AS (SELECT w, m, min(m) OVER (PARTITION BY w) AS f FROM p),
g AS (SELECT f, m - f AS later, count(*) AS active FROM c GROUP BY 1, 2)
SELECT make_timestamp(f // 12, f % 12 + 1, 1, 0, 0, 0) AS cohort, later AS months_later,
       max(active) FILTER (later = 0) OVER (PARTITION BY f) AS cohort_size, active,
       active / max(active) FILTER (later = 0) OVER (PARTITION BY f)::DOUBLE AS retention
FROM g
