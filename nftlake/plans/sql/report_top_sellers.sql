-- Sellers ranked by sales, with their alias.
WITH g AS (SELECT from_address AS seller_address, count(*) AS sales FROM nft_transfers GROUP BY 1)
SELECT seller_address, list_extract(['Ada', 'Bruno', 'Chloe', 'Dario', 'Elena', 'Felix', 'Greta', 'Hugo', 'Iris', 'Jonas', 'Kira', 'Leon', 'Maya', 'Nico', 'Olga', 'Pablo', 'Quinn', 'Rosa', 'Sven', 'Tara'], CAST(('0x' || substr(md5(coalesce(seller_address, '')), 1, 2)) AS INTEGER) % 20 + 1) || ' ' || list_extract(['Abbott', 'Berg', 'Costa', 'Dalton', 'Eriksen', 'Fischer', 'Garcia', 'Holm', 'Ibsen', 'Jansen', 'Keller', 'Lindqvist', 'Moreau', 'Novak', 'Okafor', 'Petrov', 'Quiroga', 'Rossi', 'Silva', 'Tanaka'], CAST(('0x' || substr(md5(coalesce(seller_address, '')), 3, 2)) AS INTEGER) % 20 + 1) || ' ' || CAST(CAST(('0x' || substr(md5(coalesce(seller_address, '')), 5, 4)) AS INTEGER) % 1000 AS VARCHAR) AS alias, sales,
  row_number() OVER (ORDER BY sales DESC, seller_address ASC NULLS LAST) AS rank FROM g
