-- Tokens minted per minter with alias and rank.
WITH tokens AS (
  SELECT nft_address, token_address, token_id, insert_date, json_data,
    CASE WHEN json_type(json_data::JSON, '$.name') = 'VARCHAR' THEN json_extract_string(json_data, '$.name') END AS name,
    CASE WHEN json_type(json_data::JSON, '$.symbol') = 'VARCHAR' THEN json_extract_string(json_data, '$.symbol') END AS symbol,
    CASE WHEN json_type(json_data::JSON, '$.contract_type') = 'VARCHAR' THEN json_extract_string(json_data, '$.contract_type') END AS contract_type,
    CASE WHEN json_type(json_data::JSON, '$.minter_address') = 'VARCHAR' THEN json_extract_string(json_data, '$.minter_address') END AS minter_address
  FROM (
    SELECT *, row_number() OVER (PARTITION BY nft_address, token_address, token_id ORDER BY insert_date, json_data) AS rn
    FROM (SELECT * FROM nft_token_raw WHERE json_valid(json_data))
    WHERE json_type(json_data::JSON) = 'OBJECT'
  ) WHERE rn = 1
), g AS (SELECT minter_address, count(*) AS cnt FROM tokens GROUP BY 1)
SELECT minter_address, cnt, list_extract(['Amber', 'Brisk', 'Cosmic', 'Dusky', 'Eager', 'Frosty', 'Gentle', 'Hidden', 'Ivory', 'Jolly', 'Kind', 'Lunar', 'Misty', 'Noble', 'Opal', 'Proud', 'Quiet', 'Rapid', 'Silent', 'Vast'], CAST(('0x' || substr(md5(coalesce(minter_address, '')), 1, 2)) AS INTEGER) % 20 + 1) || ' ' || list_extract(['Badger', 'Comet', 'Dune', 'Falcon', 'Glacier', 'Harbor', 'Iguana', 'Jackal', 'Kestrel', 'Lynx', 'Meadow', 'Nebula', 'Otter', 'Pine', 'Quarry', 'Reef', 'Summit', 'Thistle', 'Valley', 'Willow'], CAST(('0x' || substr(md5(coalesce(minter_address, '')), 3, 2)) AS INTEGER) % 20 + 1) || ' ' || CAST(CAST(('0x' || substr(md5(coalesce(minter_address, '')), 5, 4)) AS INTEGER) % 1000 AS VARCHAR) AS minter_name,
  row_number() OVER (ORDER BY cnt DESC, minter_address ASC NULLS LAST) AS rank FROM g
