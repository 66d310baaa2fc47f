-- Net revenue per month of the sales that the feeds would store.
-- uses: curated_batches
SELECT date_trunc('month', invoice_date_utc)::TIMESTAMP AS mes, sum(net_revenue)::DECIMAL(24, 2) AS ventas_netas
FROM curated_batches
WHERE fact = 'sale' AND process_date = DATE '2024-01-15'
GROUP BY mes
ORDER BY mes
