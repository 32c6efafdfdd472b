-- Per wallet: wei from selling minus wei paid for buying, with counts.
WITH b AS (SELECT to_address AS address, count(*) AS purchases, coalesce(sum(TRY_CAST(trim(value) AS DECIMAL(38,0))), 0) AS bought FROM nft_transfers
           WHERE to_address IS NOT NULL AND to_address <> '0x0000000000000000000000000000000000000000' GROUP BY 1),
     s AS (SELECT from_address AS address, count(*) AS sales, coalesce(sum(TRY_CAST(trim(value) AS DECIMAL(38,0))), 0) AS sold FROM nft_transfers
           WHERE from_address IS NOT NULL AND from_address <> '0x0000000000000000000000000000000000000000' GROUP BY 1)
SELECT coalesce(b.address, s.address) AS address, coalesce(s.sales, 0) AS sales, coalesce(b.purchases, 0) AS purchases,
       CAST(coalesce(s.sold, 0) AS DECIMAL(38,0)) AS sold, CAST(coalesce(b.bought, 0) AS DECIMAL(38,0)) AS bought,
       CAST(coalesce(s.sold, 0) - coalesce(b.bought, 0) AS DECIMAL(38,0)) AS net
FROM b FULL OUTER JOIN s ON b.address = s.address
