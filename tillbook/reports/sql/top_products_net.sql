-- The ten products with the most net revenue.
SELECT product_code, sum(net_revenue)::DECIMAL(24, 2) AS revenue_neto
FROM dw_sales
GROUP BY ALL
ORDER BY revenue_neto DESC NULLS FIRST, product_code
LIMIT 10
