-- Buyers ranked by purchases, with their alias.
WITH g AS (SELECT to_address AS buyer_address, count(*) AS purchases FROM nft_transfers GROUP BY 1)
SELECT buyer_address, list_extract(['Ada', 'Bruno', 'Chloe', 'Dario', 'Elena', 'Felix', 'Greta', 'Hugo', 'Iris', 'Jonas', 'Kira', 'Leon', 'Maya', 'Nico', 'Olga', 'Pablo', 'Quinn', 'Rosa', 'Sven', 'Tara'], CAST(('0x' || substr(md5(coalesce(buyer_address, '')), 1, 2)) AS INTEGER) % 20 + 1) || ' ' || list_extract(['Abbott', 'Berg', 'Costa', 'Dalton', 'Eriksen', 'Fischer', 'Garcia', 'Holm', 'Ibsen', 'Jansen', 'Keller', 'Lindqvist', 'Moreau', 'Novak', 'Okafor', 'Petrov', 'Quiroga', 'Rossi', 'Silva', 'Tanaka'], CAST(('0x' || substr(md5(coalesce(buyer_address, '')), 3, 2)) AS INTEGER) % 20 + 1) || ' ' || CAST(CAST(('0x' || substr(md5(coalesce(buyer_address, '')), 5, 4)) AS INTEGER) % 1000 AS VARCHAR) AS alias, purchases,
  row_number() OVER (ORDER BY purchases DESC, buyer_address ASC NULLS LAST) AS rank FROM g
