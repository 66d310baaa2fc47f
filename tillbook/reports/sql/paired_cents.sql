-- Each sold product's amounts in cents, summed over every pair of one of its sales and one of its returns.
-- Whole cents let the ratios be rounded with integer arithmetic.
SELECT product_code, (100 * sum(gross_revenue))::HUGEINT AS gross,
       (100 * sum(coalesce(return_value, 0)))::HUGEINT AS returned
FROM dw_sales LEFT JOIN dw_returns USING (product_code)
GROUP BY product_code
