-- The receiver of each token's last transfer in chain order.
WITH r AS (
  SELECT nft_address, token_id, block_timestamp AS ts, block_number AS bn, transaction_index AS ti, log_index AS li, to_address
  FROM nft_transfers WHERE nft_address IS NOT NULL AND token_id IS NOT NULL AND block_timestamp IS NOT NULL
), k AS (
  SELECT *, row_number() OVER (PARTITION BY nft_address, token_id ORDER BY ts DESC, bn DESC NULLS LAST, ti DESC NULLS LAST, li DESC NULLS LAST, to_address DESC NULLS LAST) AS b,
         count(*) OVER (PARTITION BY nft_address, token_id) AS n
  FROM r
), holders AS (SELECT nft_address, token_id, to_address AS holder, ts AS acquired_at, n AS transfers FROM k WHERE b = 1)
SELECT * FROM holders
