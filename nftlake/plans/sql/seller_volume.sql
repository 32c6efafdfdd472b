-- Exact wei and ether sold per wallet.
SELECT from_address AS seller_address, sum(TRY_CAST(trim(value) AS DECIMAL(38,0))) AS total_value, CAST(sum(TRY_CAST(trim(value) AS DECIMAL(38,0))) AS DOUBLE) / 1e18 AS total_ether
FROM nft_transfers GROUP BY from_address
