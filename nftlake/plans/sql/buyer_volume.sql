-- Exact wei and ether bought per wallet.
SELECT to_address AS buyer_address, sum(TRY_CAST(trim(value) AS DECIMAL(38,0))) AS total_value, CAST(sum(TRY_CAST(trim(value) AS DECIMAL(38,0))) AS DOUBLE) / 1e18 AS total_ether
FROM nft_transfers GROUP BY to_address
