-- Per collection: tokens, distinct holders, the largest holder and its share.
WITH r AS (
  SELECT nft_address, token_id, block_timestamp AS ts, block_number AS bn, transaction_index AS ti, log_index AS li, to_address
  FROM nft_transfers WHERE nft_address IS NOT NULL AND token_id IS NOT NULL AND block_timestamp IS NOT NULL
), k AS (
  SELECT *, row_number() OVER (PARTITION BY nft_address, token_id ORDER BY ts DESC, bn DESC NULLS LAST, ti DESC NULLS LAST, li DESC NULLS LAST, to_address DESC NULLS LAST) AS b,
         count(*) OVER (PARTITION BY nft_address, token_id) AS n
  FROM r
), holders AS (SELECT nft_address, token_id, to_address AS holder, ts AS acquired_at, n AS transfers FROM k WHERE b = 1),
per AS (SELECT nft_address, holder, count(*) AS held FROM holders WHERE holder IS NOT NULL GROUP BY 1, 2),
top AS (SELECT *, row_number() OVER (PARTITION BY nft_address ORDER BY held DESC, holder) AS r FROM per),
t AS (SELECT nft_address, count(*) AS tokens FROM holders GROUP BY 1),
hc AS (SELECT nft_address, count(*) AS holders FROM per GROUP BY 1)
SELECT t.nft_address, t.tokens, coalesce(hc.holders, 0) AS holders, top.holder AS top_holder,
       CAST(top.held AS DOUBLE) / t.tokens AS top_share
FROM t LEFT JOIN hc ON t.nft_address = hc.nft_address LEFT JOIN top ON top.nft_address = t.nft_address AND top.r = 1
