-- Each return with the same customer's latest earlier sale of the product.
SELECT r.return_id, s.sale_id, (r.invoice_date_utc::DATE - s.invoice_date_utc::DATE)::INT AS days_between,
       r.quantity_returned > s.quantity AS exceeds_sale
FROM dw_returns AS r
LEFT JOIN (FROM dw_sales WHERE customer_id <> 'UNKNOWN') AS s
    ON s.customer_id = r.customer_id AND s.product_code = r.product_code AND s.invoice_date_utc <= r.invoice_date_utc
QUALIFY row_number() OVER (PARTITION BY r.return_id ORDER BY s.invoice_date_utc DESC, s.sale_id DESC) = 1
