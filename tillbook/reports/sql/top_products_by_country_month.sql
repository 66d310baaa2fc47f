-- The ten best-selling products of each country and month.
WITH sold AS (
    SELECT country, date_trunc('month', invoice_date_utc)::DATE AS month, product_code,
           sum(quantity)::BIGINT AS units, sum(gross_revenue)::DECIMAL(24, 2) AS gross_revenue
    FROM dw_sales
    GROUP BY 1, 2, 3
)
SELECT country, month,
       (row_number() OVER (PARTITION BY country, month ORDER BY gross_revenue DESC, product_code))::INT AS rank_no,
       product_code, canonical_name, units, gross_revenue
FROM sold LEFT JOIN dw_products USING (product_code)
QUALIFY rank_no <= 10
