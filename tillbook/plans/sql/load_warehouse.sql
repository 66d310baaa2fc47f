-- Control totals after the run of 2024-01-15.
-- uses: loaded_facts, upsert_product_catalog
SELECT fact || 's' AS table_name, process_date, count(*) AS row_count, sum(quantity)::BIGINT AS units,
       coalesce(sum(amount), 0)::DECIMAL(24, 2) AS amount
FROM loaded_facts
GROUP BY fact, process_date
UNION ALL
SELECT 'products', NULL, count(*), NULL, NULL FROM upsert_product_catalog
