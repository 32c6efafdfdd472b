-- Every raw token row with its quarantine reason; only valid documents are compared for repeats.
WITH v AS (
  SELECT *, CASE WHEN json_valid(json_data) THEN json_type(json_data::JSON) = 'OBJECT' ELSE false END AS valid FROM nft_token_raw
)
SELECT nft_address, token_address, token_id, insert_date, json_data,
  CASE WHEN NOT valid THEN 'invalid_json'
       WHEN row_number() OVER (PARTITION BY nft_address, token_address, token_id, valid ORDER BY insert_date, json_data) > 1 THEN 'duplicate' END AS reason
FROM v
