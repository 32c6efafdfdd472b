-- Each buy followed by the same wallet's sale of the token.
WITH e AS (
  SELECT nft_address, token_id, transaction_hash, log_index, block_timestamp AS ts, block_number AS bn, transaction_index AS ti,
         from_address, to_address, TRY_CAST(trim(value) AS DECIMAL(38,0)) AS wei
  FROM nft_transfers WHERE nft_address IS NOT NULL AND token_id IS NOT NULL AND block_timestamp IS NOT NULL 
), d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY nft_address, token_id, transaction_hash, log_index
                                 ORDER BY ts, bn NULLS FIRST, ti NULLS FIRST, from_address NULLS FIRST, to_address NULLS FIRST, wei NULLS FIRST) AS k
    FROM e) WHERE k = 1
),
n AS (SELECT nft_address, token_id, to_address, ts, wei, lead(from_address) OVER w AS next_from, lead(ts) OVER w AS next_ts,
             lead(wei) OVER w AS next_wei FROM d WINDOW w AS (PARTITION BY nft_address, token_id ORDER BY ts, bn NULLS FIRST, ti NULLS FIRST, log_index NULLS FIRST, transaction_hash))
SELECT nft_address, token_id, to_address AS wallet, ts AS bought_at, next_ts AS sold_at, wei AS buy_wei, next_wei AS sell_wei,
       next_wei - wei AS profit
FROM n WHERE to_address = next_from AND to_address <> '0x0000000000000000000000000000000000000000'
