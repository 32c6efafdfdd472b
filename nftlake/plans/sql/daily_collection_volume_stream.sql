-- Per collection and UTC day: transfers, paid transfers and exact volume.
SELECT nft_address, CAST(block_timestamp AS DATE) AS day, count(*) AS transfers, count(*) FILTER (WHERE TRY_CAST(trim(value) AS DECIMAL(38,0)) > 0) AS paid_transfers,
       sum(TRY_CAST(trim(value) AS DECIMAL(38,0))) AS volume
FROM nft_transfers WHERE block_timestamp IS NOT NULL GROUP BY 1, 2
