-- Spellings of addresses stored in more than one letter case.
WITH r AS (
  SELECT 'nft_transfers' AS table_name, nft_address FROM nft_transfers
  UNION ALL SELECT 'nft_token_raw', nft_address FROM nft_token_raw
  UNION ALL SELECT 'nft_trade_raw', nft_address FROM nft_trade_raw
), c AS (SELECT lower(nft_address) AS address, table_name, nft_address AS spelling, count(*) AS rows FROM r WHERE nft_address IS NOT NULL GROUP BY 1, 2, 3)
SELECT * FROM c WHERE address IN (SELECT address FROM c GROUP BY address HAVING count(DISTINCT spelling) >= 2)
