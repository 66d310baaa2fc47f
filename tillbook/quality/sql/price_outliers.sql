-- The sales priced at five times their product's median, or at a fifth of it.
WITH medians AS (
    SELECT product_code, unit_price AS median_price
    FROM dw_sales
    WINDOW product AS (PARTITION BY product_code)
    QUALIFY count(*) OVER product >= 10
        AND row_number() OVER (product ORDER BY unit_price) = ceil(count(*) OVER product / 2)
)
SELECT sale_id, product_code, unit_price, median_price,
       CASE WHEN unit_price >= 5 * median_price THEN 'high' WHEN 5 * unit_price <= median_price THEN 'low'
       END AS direction
FROM dw_sales JOIN medians USING (product_code)
WHERE direction IS NOT NULL
