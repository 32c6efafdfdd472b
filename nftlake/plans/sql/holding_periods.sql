-- Completed holding periods per collection, in days.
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
p AS (SELECT nft_address, (epoch_us(lead(ts) OVER w) - epoch_us(ts)) / 86400000000.0 AS days FROM d WINDOW w AS (PARTITION BY nft_address, token_id ORDER BY ts, bn NULLS FIRST, ti NULLS FIRST, log_index NULLS FIRST, transaction_hash))
SELECT nft_address, count(*) AS periods, avg(days) AS avg_days, max(days) AS max_days FROM p WHERE days IS NOT NULL GROUP BY 1
