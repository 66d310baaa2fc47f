-- The feeds' storable sales against the stored ones, per month.
-- uses: curated_batches
WITH fed AS (FROM curated_batches WHERE fact = 'sale' AND process_date = DATE '2024-01-15')
SELECT date_trunc('month', invoice_date_utc)::DATE AS month,
       CASE WHEN s.sale_id IS NULL THEN 'feed_only'
            WHEN f.fact IS NULL THEN 'warehouse_only'
            WHEN f.quantity = s.quantity AND f.unit_price = s.unit_price AND f.amount = s.gross_revenue THEN 'equal'
            ELSE 'different' END AS status,
       count(*) AS line_count, coalesce(sum(f.amount), 0)::DECIMAL(24, 2) AS feed_gross,
       coalesce(sum(s.gross_revenue), 0)::DECIMAL(24, 2) AS warehouse_gross
FROM fed AS f FULL JOIN dw_sales AS s USING (invoice_no, product_code, invoice_date_utc, source_dataset)
GROUP BY 1, 2
