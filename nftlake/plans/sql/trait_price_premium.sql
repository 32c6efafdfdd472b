-- Mean paid wei per collection trait value against the collection's mean paid wei.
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
paid AS (SELECT token_address, token_id, TRY_CAST(trim(value) AS DECIMAL(38,0)) AS wei FROM nft_transfers WHERE TRY_CAST(trim(value) AS DECIMAL(38,0)) > 0),
j AS (SELECT paid.token_address, pairs.trait_type, pairs.value, paid.wei FROM paid JOIN pairs ON paid.token_address = pairs.token_address AND paid.token_id = pairs.token_id),
per AS (SELECT token_address, trait_type, value, count(*) AS sales, avg(CAST(wei AS DOUBLE)) AS avg_wei FROM j GROUP BY 1, 2, 3),
base AS (SELECT token_address, avg(CAST(wei AS DOUBLE)) AS base FROM paid
         WHERE EXISTS (SELECT 1 FROM tokens t WHERE t.token_address = paid.token_address AND t.token_id = paid.token_id) GROUP BY 1)
SELECT per.token_address, trait_type, value, sales, avg_wei, avg_wei / base AS premium FROM per JOIN base USING (token_address)
