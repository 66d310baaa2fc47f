-- Stored net revenue per month.
SELECT date_trunc('month', invoice_date_utc)::TIMESTAMP AS mes, sum(net_revenue)::DECIMAL(24, 2) AS ventas_netas
FROM dw_sales
GROUP BY mes
ORDER BY mes
