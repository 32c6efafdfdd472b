-- Every landed page, unchanged, as replayed from the archive.
SELECT feed, nft_address, fetched_at, body FROM api_pages
