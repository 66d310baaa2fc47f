-- One version per change of a product's attributes.
WITH counted AS (
    SELECT *, (canonical_description, category, supplier_country, is_active, source) AS state
    FROM catalog_feed
    WHERE product_code IS NOT NULL
    QUALIFY entry_id = min(entry_id) OVER (PARTITION BY product_code, run_date)
), starts AS (
    FROM counted QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY product_code ORDER BY run_date)
)
SELECT product_code, (row_number() OVER by_run)::INT AS version_no, canonical_description, category,
       supplier_country, is_active, source, run_date AS valid_from, lead(run_date) OVER by_run AS valid_to
FROM starts
WINDOW by_run AS (PARTITION BY product_code ORDER BY run_date)
