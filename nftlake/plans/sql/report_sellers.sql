-- Per collection and seller: sales and wei sold.
SELECT nft_address, from_address AS seller_address, count(*) AS sales, sum(TRY_CAST(trim(value) AS DECIMAL(38,0))) AS total_value FROM nft_transfers GROUP BY 1, 2
