-- The five collections with the most similar buyer sets for each collection.
WITH b AS (SELECT DISTINCT nft_address AS a, to_address AS w FROM nft_transfers WHERE nft_address IS NOT NULL AND to_address IS NOT NULL),
n AS (SELECT a, count(*) AS n FROM b GROUP BY a),
s AS (SELECT x.a AS a, y.a AS b, count(*) AS shared FROM b x JOIN b y ON x.w = y.w AND x.a <> y.a GROUP BY 1, 2),
j AS (SELECT s.a, s.b, shared, shared / (p.n + q.n - shared)::DOUBLE AS jaccard FROM s JOIN n p ON p.a = s.a JOIN n q ON q.a = s.b)
SELECT * FROM (SELECT a AS nft_address, row_number() OVER (PARTITION BY a ORDER BY jaccard DESC, b) AS rank, b AS neighbour, shared, jaccard FROM j)
WHERE rank <= 5
