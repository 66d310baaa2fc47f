-- The waiting rows that can't be stored.
-- uses: checked_pending_rows
SELECT fact, row_id, process_date AS run_date, broken_rule FROM checked_pending_rows WHERE broken_rule IS NOT NULL
