-- The product table after the names derived from the feeds.
-- uses: canonical_descriptions
WITH batch AS (FROM canonical_descriptions WHERE length(product_code) <= 50 AND length(canonical_description) <= 255)
FROM dw_products ANTI JOIN batch USING (product_code)
UNION ALL
SELECT product_code, canonical_description, 'SIN_CATEGORIA', NULL, true, 'derived_from_transactions' FROM batch
