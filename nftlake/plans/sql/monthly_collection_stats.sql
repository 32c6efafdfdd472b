-- Monthly market summary per collection.
WITH t AS (SELECT nft_address, date_trunc('month', block_timestamp) AS month, to_address, TRY_CAST(trim(value) AS DECIMAL(38,0)) AS wei FROM nft_transfers WHERE block_timestamp IS NOT NULL),
g AS (SELECT nft_address, month, count(*) AS transfers, count(*) FILTER (WHERE wei > 0) AS paid,
  CAST(coalesce(sum(wei) FILTER (WHERE wei > 0), 0) AS HUGEINT) AS volume, count(DISTINCT to_address) AS buyers FROM t GROUP BY 1, 2)
SELECT nft_address, month, transfers, paid, CAST(volume AS DECIMAL(38,0)) AS volume,
  CASE WHEN paid > 0 THEN CAST((2 * volume * 10000 + paid) // (2 * paid) AS DECIMAL(38,0)) * CAST(0.0001 AS DECIMAL(38,4)) END AS avg_paid, buyers
FROM g
