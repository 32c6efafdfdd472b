-- Buyer totals as they come back from the CSV export.
SELECT to_address AS buyer_address, sum(TRY_CAST(trim(value) AS DECIMAL(38,0))) AS total_value FROM nft_transfers WHERE to_address IS NOT NULL GROUP BY 1
