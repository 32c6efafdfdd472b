-- Distinct buyers and sellers per collection and UTC month.
SELECT nft_address, date_trunc('month', block_timestamp) AS month, count(DISTINCT to_address) AS buyers,
  count(DISTINCT CASE WHEN from_address <> '0x0000000000000000000000000000000000000000' THEN from_address END) AS sellers
FROM nft_transfers WHERE block_timestamp IS NOT NULL GROUP BY 1, 2
