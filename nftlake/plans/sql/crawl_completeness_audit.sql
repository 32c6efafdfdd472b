-- Stored items of each collection beside the greatest total that the API reported.
WITH s AS (
  SELECT 'tokens' AS feed, lower(nft_address) AS a, count(DISTINCT (token_address, token_id)) AS stored FROM nft_token_raw GROUP BY 1, 2
  UNION ALL SELECT 'transfers', lower(nft_address), count(DISTINCT (transaction_hash, log_index, token_id)) FROM nft_transfers GROUP BY 1, 2
  UNION ALL SELECT 'trades', lower(nft_address), count(DISTINCT transaction_hash) FROM nft_trade_raw GROUP BY 1, 2
), p AS (
  SELECT feed, lower(nft_address) AS a, max(api_total) FILTER (api_total > 0) AS expected,
         coalesce(bool_or(fully_processed), false) AS finished, true AS tracked
  FROM crawl_progress GROUP BY 1, 2
), j AS (
  SELECT coalesce(p.feed, s.feed) AS feed, coalesce(p.a, s.a) AS nft_address, expected, coalesce(stored, 0) AS stored,
         coalesce(finished, false) AS finished, tracked
  FROM p FULL JOIN s ON p.feed = s.feed AND p.a = s.a
), m AS (SELECT *, CASE WHEN expected IS NOT NULL THEN greatest(expected - stored, 0) END AS missing FROM j)
SELECT feed, nft_address, expected, stored, missing, finished,
       CASE WHEN tracked IS NULL THEN 'untracked' WHEN expected IS NULL THEN 'unknown' WHEN missing = 0 THEN 'complete'
            WHEN finished THEN 'gap' ELSE 'open' END AS status
FROM m
