-- Lowest and highest paid wei and paid transfers per collection and UTC day.
SELECT nft_address, CAST(block_timestamp AS DATE) AS day, min(TRY_CAST(trim(value) AS DECIMAL(38,0))) AS floor_wei, max(TRY_CAST(trim(value) AS DECIMAL(38,0))) AS top_wei, count(*) AS paid_transfers
FROM nft_transfers WHERE block_timestamp IS NOT NULL AND TRY_CAST(trim(value) AS DECIMAL(38,0)) > 0 GROUP BY 1, 2
