-- Each product's daily totals under both definitions of net.
-- uses: product_days
SELECT product_code, day, sale_count, return_count, gross AS gross_revenue, returned AS return_value,
       (gross - returned)::DECIMAL(24, 2) AS true_net, (gross - sale_count * returned)::DECIMAL(24, 2) AS line_rule_net
FROM product_days
