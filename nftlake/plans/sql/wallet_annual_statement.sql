-- Cost of tokens that each wallet held, bought and sold in each year, with proceeds and gain.
WITH events AS (
  SELECT * FROM (
    SELECT *, coalesce(TRY_CAST(trim(value) AS DECIMAL(38,0)), 0) AS wei,
      row_number() OVER (PARTITION BY nft_address, token_id, transaction_hash, log_index ORDER BY json_data) AS copy
    FROM nft_transfers WHERE block_timestamp IS NOT NULL)
  WHERE copy = 1
), held AS (
  SELECT to_address AS wallet, year(block_timestamp AT TIME ZONE 'UTC') AS began, wei AS cost,
    year(lead(block_timestamp) OVER token AT TIME ZONE 'UTC') AS ended, lead(wei) OVER token AS proceeds
  FROM events
  WINDOW token AS (PARTITION BY nft_address, token_id ORDER BY block_timestamp, block_number NULLS FIRST,
                   transaction_index NULLS FIRST, log_index NULLS FIRST, transaction_hash NULLS FIRST)
), years AS (
  SELECT *, unnest(range(began, coalesce(ended, (SELECT max(began) FROM held)) + 1)) AS year
  FROM held WHERE wallet IS NOT NULL AND wallet <> '0x0000000000000000000000000000000000000000'
), sums AS (
  SELECT wallet, year,
    coalesce(sum(cost) FILTER (began < year), 0) AS opening_cost, coalesce(sum(cost) FILTER (began = year), 0) AS bought,
    coalesce(sum(cost) FILTER (ended = year), 0) AS sold_cost, coalesce(sum(proceeds) FILTER (ended = year), 0) AS proceeds
  FROM years GROUP BY 1, 2
)
SELECT wallet, year, opening_cost, bought, sold_cost, proceeds, proceeds - sold_cost AS gain,
  opening_cost + bought - sold_cost AS closing_cost
FROM sums
