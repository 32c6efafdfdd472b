-- Per collection and buyer: purchases and wei, ranked within the collection.
WITH g AS (SELECT nft_address, to_address AS buyer_address, count(*) AS purchases, sum(TRY_CAST(trim(value) AS DECIMAL(38,0))) AS total_value FROM nft_transfers GROUP BY 1, 2)
SELECT nft_address, buyer_address, purchases, total_value,
  row_number() OVER (PARTITION BY nft_address ORDER BY purchases DESC, buyer_address ASC NULLS LAST) AS rank FROM g
