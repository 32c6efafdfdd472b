-- Pending collections of each feed in the crawler's order.
SELECT feed, nft_address, api_total, api_page, api_cursor,
       row_number() OVER (PARTITION BY feed ORDER BY CASE WHEN feed <> 'transfers' THEN api_total END ASC NULLS FIRST, CASE WHEN feed = 'transfers' THEN api_total END DESC NULLS LAST, nft_address) AS position
FROM crawl_progress WHERE coalesce(fully_processed = false AND in_progress = false AND (feed <> 'tokens' OR api_total > 0), false)
