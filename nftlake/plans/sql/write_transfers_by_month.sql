-- Every transfer with its UTC month label.
SELECT *, coalesce(strftime(block_timestamp, '%Y-%m'), '__none__') AS month FROM nft_transfers
