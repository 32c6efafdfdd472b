-- Per wallet: purchases, wei bought and wei sold.
WITH b AS (SELECT to_address AS address, count(*) AS buy_count, coalesce(sum(TRY_CAST(trim(value) AS DECIMAL(38,0))), 0) AS bought_value FROM nft_transfers WHERE to_address IS NOT NULL GROUP BY 1),
     s AS (SELECT from_address AS address, coalesce(sum(TRY_CAST(trim(value) AS DECIMAL(38,0))), 0) AS sold_value FROM nft_transfers WHERE from_address IS NOT NULL GROUP BY 1)
SELECT coalesce(b.address, s.address) AS address, coalesce(b.buy_count, 0) AS buy_count,
       CAST(coalesce(b.bought_value, 0) AS DECIMAL(38,0)) AS bought_value, CAST(coalesce(s.sold_value, 0) AS DECIMAL(38,0)) AS sold_value
FROM b FULL OUTER JOIN s ON b.address = s.address
