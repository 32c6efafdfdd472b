-- Tokens held per wallet, valued at each collection's last paid price.
WITH r AS (
  SELECT nft_address, token_id, block_timestamp AS ts, block_number AS bn, transaction_index AS ti, log_index AS li, to_address
  FROM nft_transfers WHERE nft_address IS NOT NULL AND token_id IS NOT NULL AND block_timestamp IS NOT NULL
), k AS (
  SELECT *, row_number() OVER (PARTITION BY nft_address, token_id ORDER BY ts DESC, bn DESC NULLS LAST, ti DESC NULLS LAST, li DESC NULLS LAST, to_address DESC NULLS LAST) AS b,
         count(*) OVER (PARTITION BY nft_address, token_id) AS n
  FROM r
), holders AS (SELECT nft_address, token_id, to_address AS holder, ts AS acquired_at, n AS transfers FROM k WHERE b = 1),
paid AS (SELECT nft_address, block_timestamp AS ts, block_number AS bn, transaction_index AS ti, log_index AS li, TRY_CAST(trim(value) AS DECIMAL(38,0)) AS wei
         FROM nft_transfers WHERE nft_address IS NOT NULL AND block_timestamp IS NOT NULL AND TRY_CAST(trim(value) AS DECIMAL(38,0)) > 0),
last AS (SELECT nft_address, wei AS last_price FROM (
  SELECT *, row_number() OVER (PARTITION BY nft_address ORDER BY ts DESC, bn DESC NULLS LAST, ti DESC NULLS LAST, li DESC NULLS LAST, wei DESC) AS r FROM paid) WHERE r = 1)
SELECT h.holder AS address, count(*) AS tokens, count(l.last_price) AS priced_tokens, CAST(coalesce(sum(l.last_price), 0) AS DECIMAL(38,0)) AS value_wei
FROM holders h LEFT JOIN last l ON h.nft_address = l.nft_address WHERE h.holder IS NOT NULL GROUP BY h.holder
