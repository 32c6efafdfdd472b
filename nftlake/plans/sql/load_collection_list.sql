-- Unfinished crawl progress rows from count;address list lines.
WITH t AS (SELECT regexp_replace(line, '^\s+|\s+$', '', 'g') AS l FROM collection_list),
s AS (SELECT CASE WHEN strpos(l, ';') > 0 THEN trim(split_part(l, ';', 1)) END AS c,
             CASE WHEN strpos(l, ';') > 0 THEN regexp_replace(substr(l, strpos(l, ';') + 1), '^\s+|\s+$', '', 'g') END AS a FROM t),
g AS (SELECT lower(a) AS nft_address, max(CAST(c AS BIGINT)) AS total_token_ids FROM s
      WHERE regexp_full_match(coalesce(c, ''), '[0-9]+') AND regexp_full_match(coalesce(a, ''), '0[xX][0-9a-fA-F]{40}') GROUP BY 1)
SELECT 'tokens' AS feed, nft_address, total_token_ids, CAST(0 AS BIGINT) AS total_processed, TIMESTAMPTZ '2023-03-01 00:00:00+00' AS timestamp,
  CAST(NULL AS BIGINT) AS api_total, CAST(NULL AS BIGINT) AS api_page, CAST(NULL AS BIGINT) AS api_page_size, CAST(NULL AS VARCHAR) AS api_cursor,
  false AS fully_processed, false AS in_progress
FROM g
