-- The number of rows in each of the eight reports.
-- uses: monthly_net_revenue, category_revenue_returns, top_products_net, top_products_return_rate
-- uses: country_ticket, customer_segments, distinct_products, worst_categories
SELECT 'monthly_net_revenue' AS report, count(*) AS row_count FROM monthly_net_revenue
UNION ALL SELECT 'category_revenue_returns', count(*) FROM category_revenue_returns
UNION ALL SELECT 'top_products_net', count(*) FROM top_products_net
UNION ALL SELECT 'top_products_return_rate', count(*) FROM top_products_return_rate
UNION ALL SELECT 'country_ticket', count(*) FROM country_ticket
UNION ALL SELECT 'customer_segments', count(*) FROM customer_segments
UNION ALL SELECT 'distinct_products', count(*) FROM distinct_products
UNION ALL SELECT 'worst_categories', count(*) FROM worst_categories
