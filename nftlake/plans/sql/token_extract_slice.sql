-- Valid raw token rows 1001 to 1500 in token-key order.
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY nft_address NULLS FIRST, token_address NULLS FIRST, token_id NULLS FIRST, insert_date NULLS FIRST, json_data NULLS FIRST) AS position,
         nft_address, token_address, token_id, insert_date, json_data
  FROM nft_token_raw WHERE json_valid(json_data)) WHERE position > 1000 AND position <= 1500
