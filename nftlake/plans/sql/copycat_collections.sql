-- Collections whose name, but for case and spacing, an earlier minted collection carries.
WITH v AS (SELECT *, json_data::JSON AS d FROM (SELECT * FROM nft_token_raw WHERE json_valid(json_data)) WHERE json_type(json_data::JSON) = 'OBJECT'),
r AS (
  SELECT lower(token_address) AS a, token_id,
         trim(regexp_replace(lower(CASE WHEN json_type(d, '$.name') = 'VARCHAR' THEN json_extract_string(d, '$.name') END),
                             '[\s\x0B\x{85}\p{Z}]+', ' ', 'g')) AS form,
         CASE WHEN regexp_full_match(json_extract_string(d, '$.block_number_minted'), '[0-9]+')
              THEN TRY_CAST(json_extract_string(d, '$.block_number_minted') AS BIGINT) END AS block
  FROM v
), n AS (SELECT a, form, count(DISTINCT token_id) AS n FROM r WHERE form <> '' GROUP BY 1, 2),
c AS (
  SELECT a, form, first_block FROM (SELECT *, row_number() OVER (PARTITION BY a ORDER BY n DESC, form) AS k FROM n)
  JOIN (SELECT a, min(block) AS first_block FROM r GROUP BY a) USING (a) WHERE k = 1
), o AS (
  SELECT *, first_value(a) OVER w AS original, first_value(first_block) OVER w AS original_block FROM c
  WINDOW w AS (PARTITION BY form ORDER BY first_block NULLS LAST, a)
)
SELECT a AS token_address, form AS name_form, first_block, original AS original_address, original_block FROM o WHERE a <> original
