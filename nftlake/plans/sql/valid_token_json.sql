-- Raw token rows with well-formed JSON.
SELECT * FROM nft_token_raw WHERE json_valid(json_data)
