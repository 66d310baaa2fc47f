-- Each sold product's amounts in cents, with every stored row counted once.
SELECT product_code, (100 * sum(gross_revenue))::HUGEINT AS gross,
       (SELECT 100 * coalesce(sum(return_value), 0) FROM dw_returns AS r WHERE r.product_code = s.product_code
       )::HUGEINT AS returned
FROM dw_sales AS s
GROUP BY product_code
