-- Crawl state per feed and collection after the landed pages.
WITH p AS (
  SELECT feed, nft_address, fetched_at,
    CAST(json_extract(body, '$.total') AS BIGINT) AS total, CAST(json_extract(body, '$.page') AS BIGINT) AS page,
    CAST(json_extract(body, '$.page_size') AS BIGINT) AS page_size,
    CASE WHEN json_type(body, '$.cursor') = 'VARCHAR' THEN json_extract_string(body, '$.cursor') END AS cursor,
    CASE WHEN json_type(body, '$.result') = 'ARRAY' THEN json_array_length(body, '$.result') ELSE 0 END AS items
  FROM (SELECT * FROM api_pages WHERE json_valid(body)) v
  WHERE json_type(v.body::JSON) = 'OBJECT'
    AND json_type(body, '$.total') IN ('UBIGINT', 'BIGINT') AND json_type(body, '$.page') IN ('UBIGINT', 'BIGINT')
    AND json_type(body, '$.page_size') IN ('UBIGINT', 'BIGINT')
), latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY feed, nft_address ORDER BY fetched_at DESC, page DESC, total DESC, page_size DESC, cursor DESC NULLS LAST) AS r FROM p) WHERE r = 1
), cur AS (
  SELECT feed, nft_address, cursor AS last_cursor FROM (
    SELECT *, row_number() OVER (PARTITION BY feed, nft_address ORDER BY fetched_at DESC, page DESC) AS r FROM p WHERE cursor IS NOT NULL) WHERE r = 1
), seen AS (
  SELECT feed, nft_address, sum(items) AS seen FROM (SELECT feed, nft_address, page, max(items) AS items FROM p GROUP BY 1, 2, 3) GROUP BY 1, 2
), state AS (
  SELECT latest.feed, latest.nft_address, latest.fetched_at AS p_ts, latest.total AS p_total, latest.page AS p_page,
         latest.page_size AS p_size, latest.cursor AS p_cursor, cur.last_cursor, seen.seen
  FROM latest JOIN seen ON latest.feed = seen.feed AND latest.nft_address = seen.nft_address
  LEFT JOIN cur ON latest.feed = cur.feed AND latest.nft_address = cur.nft_address
)
SELECT coalesce(o.feed, s.feed) AS feed, coalesce(o.nft_address, s.nft_address) AS nft_address, o.total_token_ids,
  CASE WHEN s.p_ts IS NOT NULL THEN coalesce(o.total_processed, 0) + s.seen ELSE o.total_processed END AS total_processed,
  CASE WHEN s.p_ts IS NOT NULL THEN s.p_ts ELSE o.timestamp END AS timestamp,
  CASE WHEN s.p_ts IS NOT NULL THEN s.p_total ELSE o.api_total END AS api_total,
  CASE WHEN s.p_ts IS NOT NULL THEN s.p_page ELSE o.api_page END AS api_page,
  CASE WHEN s.p_ts IS NOT NULL THEN s.p_size ELSE o.api_page_size END AS api_page_size,
  CASE WHEN s.p_ts IS NOT NULL THEN coalesce(s.last_cursor, o.api_cursor) ELSE o.api_cursor END AS api_cursor,
  CASE WHEN s.p_ts IS NOT NULL THEN (s.p_cursor IS NULL OR (s.p_total > 0 AND (s.p_page + 1) * s.p_size >= s.p_total)) ELSE o.fully_processed END AS fully_processed,
  CASE WHEN s.p_ts IS NOT NULL THEN false ELSE o.in_progress END AS in_progress
FROM crawl_progress o FULL OUTER JOIN state s ON o.feed = s.feed AND o.nft_address = s.nft_address
