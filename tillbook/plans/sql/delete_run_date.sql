-- The rows that other runs than that of 2024-01-14 stored.
-- uses: stored_ids
FROM stored_ids WHERE process_date <> DATE '2024-01-14'
