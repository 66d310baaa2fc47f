-- The stored rows that break each constraint.
-- uses: stored_facts
WITH judged AS (
    SELECT fact || 's' AS table_name, stored_id AS id,
           [invoice_no, product_code, invoice_date_utc::TEXT, source_dataset] AS key,
           CASE WHEN invoice_no IS NULL OR product_code IS NULL OR quantity IS NULL OR invoice_date_utc IS NULL
                     OR fact = 'sale' AND (unit_price IS NULL OR amount IS NULL) THEN 'missing'
                WHEN list_max([length(text) FOR text IN [invoice_no, product_code, customer_id, source_dataset]]) > 50
                     OR length(country) > 100 THEN 'too_long'
                WHEN quantity <= 0 OR fact = 'sale' AND unit_price <= 0 THEN 'not_positive' END AS broken
    FROM stored_facts
    UNION ALL
    SELECT 'products', NULL, [product_code],
           CASE WHEN product_code IS NULL THEN 'missing'
                WHEN greatest(length(product_code), length(source)) > 50 OR length(canonical_name) > 255
                     OR greatest(length(category), length(supplier_country)) > 100 THEN 'too_long' END
    FROM dw_products
    UNION ALL
    SELECT 'rejected_records', rejected_id, NULL,
           CASE WHEN reason IS NULL THEN 'missing' WHEN length(source_dataset) > 50 THEN 'too_long' END
    FROM dw_rejects
), checklist AS (
    SELECT table_name, unnest(['missing', 'too_long', 'not_positive'] || unique_rules) AS rule
    FROM (VALUES ('sales', ['repeated_id', 'repeated_key']), ('returns', ['repeated_id', 'repeated_key']),
                 ('products', ['repeated_key']), ('rejected_records', ['repeated_id'])
    ) AS tables(table_name, unique_rules)
)
SELECT table_name, rule,
       CASE rule WHEN 'repeated_id' THEN count(id) - count(DISTINCT id)
                 WHEN 'repeated_key' THEN count(key) - count(DISTINCT key)
                 ELSE count(*) FILTER (broken = rule) END AS broken_rows
FROM checklist LEFT JOIN judged USING (table_name)
GROUP BY table_name, rule
