-- Share of minted tokens still without a resale after each number of days.
WITH t AS (
  SELECT nft_address, token_id, epoch_us(block_timestamp) AS moment, from_address, TRY_CAST(trim(value) AS DECIMAL(38,0)) AS wei
  FROM nft_transfers WHERE block_timestamp IS NOT NULL
), minted AS (
  SELECT nft_address, token_id, min(moment) AS minted FROM t WHERE from_address = '0x0000000000000000000000000000000000000000' GROUP BY 1, 2
), first_sale AS (
  SELECT m.nft_address, m.token_id, m.minted, min(t.moment) AS sold
  FROM minted m LEFT JOIN t ON t.nft_address IS NOT DISTINCT FROM m.nft_address AND t.token_id IS NOT DISTINCT FROM m.token_id
    AND t.moment > m.minted AND t.wei > 0 AND t.from_address <> '0x0000000000000000000000000000000000000000'
  GROUP BY 1, 2, 3
), waits AS (
  SELECT nft_address, sold, (coalesce(sold, (SELECT max(moment) FROM t)) - minted) // 86400000000 AS wait_days FROM first_sale
), days AS (
  SELECT d.nft_address, d.wait_days, d.resold,
    (SELECT count(*) FROM waits w WHERE w.nft_address IS NOT DISTINCT FROM d.nft_address AND w.wait_days >= d.wait_days) AS at_risk
  FROM (SELECT nft_address, wait_days, count(sold) AS resold FROM waits GROUP BY 1, 2 HAVING count(sold) > 0) d
)
SELECT nft_address, wait_days, at_risk, resold,
  product(1 - resold / at_risk) OVER (PARTITION BY nft_address ORDER BY wait_days) AS unsold_share
FROM days
