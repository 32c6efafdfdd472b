-- Each sale token checked against stored transfers.
WITH st AS (
  SELECT transaction_hash, token_id, min(json_data) AS json_data FROM nft_trade_raw WHERE json_valid(json_data) GROUP BY 1, 2
), s AS (
  SELECT transaction_hash, token_id, CASE WHEN json_type(json_data, '$.token_address') = 'VARCHAR' THEN json_extract_string(json_data, '$.token_address') END AS token_address, CASE WHEN json_type(json_data, '$.buyer_address') = 'VARCHAR' THEN json_extract_string(json_data, '$.buyer_address') END AS buyer_address FROM st
)
SELECT s.transaction_hash, s.token_id, s.token_address,
  CASE WHEN count(t.transaction_hash) = 0 THEN 'missing'
       WHEN NOT coalesce(bool_or(t.to_address = s.buyer_address), false) THEN 'buyer_mismatch' ELSE 'ok' END AS status,
  count(DISTINCT t.log_index) AS matches
FROM s LEFT JOIN nft_transfers t ON t.transaction_hash = s.transaction_hash AND t.token_id = s.token_id AND t.token_address = s.token_address
GROUP BY 1, 2, 3
