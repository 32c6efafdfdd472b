-- Rarity score of each token from how rare its trait values are in its collection.
WITH tokens AS (
  SELECT token_address, token_id, json_data
  FROM (
    SELECT *, row_number() OVER (PARTITION BY token_address, token_id ORDER BY insert_date, json_data) AS rn
    FROM (SELECT * FROM nft_token_raw WHERE json_valid(json_data))
    WHERE json_type(json_data::JSON) = 'OBJECT'
  ) WHERE rn = 1
), pairs AS (
  SELECT DISTINCT token_address, token_id, trait_type, value FROM (
    SELECT token_address, token_id,
      CASE WHEN json_type(e, '$.trait_type') = 'VARCHAR' THEN json_extract_string(e, '$.trait_type') END AS trait_type,
      CASE WHEN json_type(e, '$.value') = 'VARCHAR' THEN json_extract_string(e, '$.value') WHEN json_type(e, '$.value') = 'NULL' OR json_type(e, '$.value') IS NULL THEN NULL ELSE json_extract(e, '$.value')::VARCHAR END AS value
    FROM (SELECT token_address, token_id, unnest(json_extract(json_data, '$.normalized_metadata.attributes[*]')) AS e
          FROM tokens WHERE json_type(json_data, '$.normalized_metadata.attributes') = 'ARRAY'))
  WHERE trait_type IS NOT NULL AND value IS NOT NULL
),
pop AS (SELECT token_address, count(*) AS population FROM tokens GROUP BY 1),
freq AS (SELECT token_address, trait_type, value, count(*) AS freq FROM pairs GROUP BY 1, 2, 3),
g AS (SELECT pairs.token_address, pairs.token_id, count(*) AS traits, sum(CAST(pop.population AS DOUBLE) / freq.freq) AS score,
        -- The sum of 1 / freq to 28 decimal places
        (sum(100000000000000000000000000000000::HUGEINT // freq.freq) + 5000) // 10000 AS rarity
      FROM pairs JOIN freq USING (token_address, trait_type, value) JOIN pop USING (token_address) GROUP BY 1, 2)
SELECT token_address, token_id, traits, score,
  row_number() OVER (PARTITION BY token_address ORDER BY rarity DESC, token_id) AS rank FROM g
