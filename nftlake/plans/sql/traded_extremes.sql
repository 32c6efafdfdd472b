-- The ten most and ten least transferred collections.
WITH c AS (SELECT nft_address, count(*) AS count FROM nft_transfers WHERE nft_address IS NOT NULL GROUP BY nft_address)
SELECT 'most' AS side, position, nft_address, count FROM (
  SELECT *, row_number() OVER (ORDER BY count DESC, nft_address) AS position FROM c) WHERE position <= 10
UNION ALL
SELECT 'least', position, nft_address, count FROM (
  SELECT *, row_number() OVER (ORDER BY count ASC, nft_address) AS position FROM c) WHERE position <= 10
