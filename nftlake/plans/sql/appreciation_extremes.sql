-- The ten tokens that gained most and the ten that lost most.
WITH chain AS (
  SELECT nft_address, token_id, block_timestamp AS ts, block_number AS bn, transaction_index AS ti, log_index AS li,
         TRY_CAST(trim(value) AS DECIMAL(38,0)) AS wei
  FROM nft_transfers WHERE nft_address IS NOT NULL AND token_id IS NOT NULL AND block_timestamp IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY nft_address, token_id ORDER BY ts, bn NULLS FIRST, ti NULLS FIRST, li NULLS FIRST, wei NULLS FIRST) AS a,
            row_number() OVER (PARTITION BY nft_address, token_id ORDER BY ts DESC, bn DESC NULLS LAST, ti DESC NULLS LAST, li DESC NULLS LAST, wei DESC NULLS LAST) AS b
  FROM chain
), changes AS (
  SELECT nft_address, token_id, min(ts) AS first_timestamp, max(ts) AS last_timestamp,
         max(CASE WHEN a = 1 THEN wei END) AS first_transfer, max(CASE WHEN b = 1 THEN wei END) AS last_transfer,
         max(CASE WHEN b = 1 THEN wei END) - max(CASE WHEN a = 1 THEN wei END) AS difference
  FROM ranked GROUP BY nft_address, token_id
), known AS (SELECT nft_address, token_id, difference FROM changes WHERE difference IS NOT NULL)
SELECT 'top' AS side, position, nft_address, token_id, difference FROM (
  SELECT *, row_number() OVER (ORDER BY difference DESC, nft_address, token_id) AS position FROM known) WHERE position <= 10
UNION ALL
SELECT 'bottom', position, nft_address, token_id, difference FROM (
  SELECT *, row_number() OVER (ORDER BY difference ASC, nft_address, token_id) AS position FROM known) WHERE position <= 10
