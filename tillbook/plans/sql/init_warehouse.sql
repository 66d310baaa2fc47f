-- An inventory of the four tables.
-- uses: stored_ids
SELECT table_name, process_date, count(*) AS row_count, min(stored_id) AS first_id, max(stored_id) AS last_id
FROM stored_ids
GROUP BY table_name, process_date
UNION ALL
SELECT 'products', NULL, count(*), NULL, NULL FROM dw_products
