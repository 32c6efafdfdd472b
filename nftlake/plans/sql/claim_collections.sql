-- Every progress row, the first five pending rows of each feed marked in progress.
WITH p AS (SELECT *, coalesce(fully_processed = false AND in_progress = false AND (feed <> 'tokens' OR api_total > 0), false) AS pending FROM crawl_progress),
r AS (SELECT *, row_number() OVER (PARTITION BY feed, pending ORDER BY CASE WHEN feed <> 'transfers' THEN api_total END ASC NULLS FIRST, CASE WHEN feed = 'transfers' THEN api_total END DESC NULLS LAST, nft_address) AS k FROM p)
SELECT feed, nft_address, total_token_ids, total_processed, timestamp, api_total, api_page, api_page_size, api_cursor,
       fully_processed, CASE WHEN pending AND k <= 5 THEN true ELSE in_progress END AS in_progress
FROM r
