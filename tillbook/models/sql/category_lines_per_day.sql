-- Each category's sale lines on the 28 days from 2023-12-18, and its daily mean over the 28 days before.
WITH lines AS (
    SELECT category, invoice_date_utc::DATE - DATE '2023-12-18' AS ahead
    FROM dw_sales LEFT JOIN dw_products USING (product_code)
)
SELECT category, DATE '2023-12-18' + step::INT AS day, count(*) FILTER (ahead = step) AS actual_lines,
       count(*) FILTER (ahead BETWEEN -28 AND -1) / 28 AS baseline_lines
FROM (SELECT *, unnest(range(28)) AS step FROM lines)
GROUP BY category, step
HAVING min(ahead) < 0
