-- Each identified return against the customer's purchases of the 720 hours before it.
SELECT r.return_id, r.quantity_returned, count(s.sale_id) AS sale_count,
       coalesce(sum(s.quantity), 0)::BIGINT AS units_bought, units_bought >= r.quantity_returned AS covered
FROM (FROM dw_returns WHERE customer_id <> 'UNKNOWN') AS r
LEFT JOIN dw_sales AS s
    ON s.customer_id = r.customer_id AND s.product_code = r.product_code
    AND s.invoice_date_utc BETWEEN r.invoice_date_utc - INTERVAL 720 HOUR AND r.invoice_date_utc
GROUP BY r.return_id, r.quantity_returned
