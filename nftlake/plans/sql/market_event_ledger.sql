-- Every transfer event once with its kind; sales carry what their document says.
WITH e AS (
  SELECT * FROM (
    SELECT lower(nft_address) AS a, *, row_number() OVER (PARTITION BY lower(nft_address), transaction_hash, log_index, token_id
                                                          ORDER BY json_data, nft_address) AS k FROM nft_transfers) WHERE k = 1
), v AS (SELECT *, json_data::JSON AS d FROM (SELECT * FROM nft_trade_raw WHERE json_valid(json_data)) WHERE json_type(json_data::JSON) = 'OBJECT'),
s AS (
  SELECT * FROM (
    SELECT lower(nft_address) AS a, transaction_hash, token_id, d, row_number() OVER (
      PARTITION BY lower(nft_address), transaction_hash, token_id ORDER BY json_data) AS k FROM v) WHERE k = 1
), j AS (
  SELECT e.*, s.d, CASE WHEN from_address = '0x0000000000000000000000000000000000000000' THEN 'mint'
      WHEN to_address = '0x0000000000000000000000000000000000000000' THEN 'burn'
      WHEN to_address = json_extract_string(s.d, '$.buyer_address') THEN 'sale' ELSE 'transfer' END AS kind
  FROM e LEFT JOIN s ON e.a = s.a AND e.transaction_hash = s.transaction_hash AND e.token_id = s.token_id
)
SELECT a AS nft_address, transaction_hash, log_index, token_id, block_timestamp, from_address, to_address, value, kind,
  CASE WHEN kind = 'sale' THEN json_extract_string(d, '$.marketplace_address') END AS marketplace_address,
  CASE WHEN kind = 'sale' THEN json_extract_string(d, '$.price_token_address') END AS price_token_address,
  CASE WHEN kind = 'sale' AND regexp_full_match(json_extract_string(d, '$.price'), '[0-9]{1,38}')
       THEN json_extract_string(d, '$.price')::DECIMAL(38, 0) END AS sale_price,
  CASE WHEN kind = 'sale' THEN json_array_length(d, '$.token_ids') END AS sale_tokens
FROM j
