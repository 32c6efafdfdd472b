-- Each token's transfer count beside its collection's.
WITH t AS (SELECT nft_address, token_id, count(*) AS token_count FROM nft_transfers GROUP BY nft_address, token_id),
     c AS (SELECT nft_address, count(*) AS collection_count FROM nft_transfers GROUP BY nft_address)
SELECT t.nft_address, t.token_id, t.token_count, c.collection_count
FROM t JOIN c ON t.nft_address IS NOT DISTINCT FROM c.nft_address
