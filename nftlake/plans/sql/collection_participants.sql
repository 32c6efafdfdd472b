-- Distinct buyers and sellers per collection.
SELECT nft_address, count(DISTINCT to_address) AS buyers,
  count(DISTINCT CASE WHEN from_address <> '0x0000000000000000000000000000000000000000' THEN from_address END) AS sellers
FROM nft_transfers GROUP BY nft_address
