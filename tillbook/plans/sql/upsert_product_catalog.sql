-- The product table after the entries of 2024-01-15.
WITH batch AS (
    SELECT product_code, canonical_description AS canonical_name, category, supplier_country, is_active, source
    FROM catalog_feed
    WHERE run_date = DATE '2024-01-15' AND product_code IS NOT NULL
      AND greatest(length(product_code), length(source)) <= 50
      AND greatest(length(canonical_description), 0) <= 255
      AND greatest(length(category), length(supplier_country), 0) <= 100
    QUALIFY entry_id = min(entry_id) OVER (PARTITION BY product_code)
)
FROM dw_products ANTI JOIN batch USING (product_code)
UNION ALL
FROM batch
