-- The customer ids that are one id apart from padding and a zero fraction.
-- uses: white_space
WITH spellings AS (
    SELECT regexp_replace(trim(customer_id, (FROM white_space)), '^([0-9]+)\.0+$', '\1') AS plain_id,
           customer_id, count(*) AS line_count, sum(gross_revenue)::DECIMAL(24, 2) AS gross_revenue
    FROM dw_sales
    WHERE customer_id <> 'UNKNOWN'
    GROUP BY customer_id
)
SELECT *, count(*) OVER (PARTITION BY plain_id) AS spelling_count FROM spellings QUALIFY spelling_count > 1
