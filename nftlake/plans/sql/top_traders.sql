-- Transfers per buying and per selling wallet, with alias.
WITH g AS (
  SELECT 'buyer' AS role, to_address AS address, count(*) AS count FROM nft_transfers GROUP BY 2
  UNION ALL
  SELECT 'seller', from_address, count(*) FROM nft_transfers GROUP BY 2)
SELECT role, address, count, list_extract(['Ada', 'Bruno', 'Chloe', 'Dario', 'Elena', 'Felix', 'Greta', 'Hugo', 'Iris', 'Jonas', 'Kira', 'Leon', 'Maya', 'Nico', 'Olga', 'Pablo', 'Quinn', 'Rosa', 'Sven', 'Tara'], CAST(('0x' || substr(md5(coalesce(address, '')), 1, 2)) AS INTEGER) % 20 + 1) || ' ' || list_extract(['Abbott', 'Berg', 'Costa', 'Dalton', 'Eriksen', 'Fischer', 'Garcia', 'Holm', 'Ibsen', 'Jansen', 'Keller', 'Lindqvist', 'Moreau', 'Novak', 'Okafor', 'Petrov', 'Quiroga', 'Rossi', 'Silva', 'Tanaka'], CAST(('0x' || substr(md5(coalesce(address, '')), 3, 2)) AS INTEGER) % 20 + 1) || ' ' || CAST(CAST(('0x' || substr(md5(coalesce(address, '')), 5, 4)) AS INTEGER) % 1000 AS VARCHAR) AS alias FROM g
