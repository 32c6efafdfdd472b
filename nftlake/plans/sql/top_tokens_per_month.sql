-- The five most transferred tokens of each UTC month.
WITH c AS (SELECT date_trunc('month', block_timestamp) AS month, nft_address, token_id, count(*) AS count FROM nft_transfers
           WHERE block_timestamp IS NOT NULL AND nft_address IS NOT NULL AND token_id IS NOT NULL GROUP BY 1, 2, 3)
SELECT * FROM (SELECT month, row_number() OVER (PARTITION BY month ORDER BY count DESC, nft_address, token_id) AS rank,
  nft_address, token_id, count FROM c) WHERE rank <= 5
