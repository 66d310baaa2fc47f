-- Whether each identified sale of September to November 2023 was followed by a return within 720 hours.
SELECT sale_id, EXISTS (
    FROM dw_returns AS r
    WHERE r.customer_id = s.customer_id AND r.product_code = s.product_code
      AND r.invoice_date_utc BETWEEN s.invoice_date_utc AND s.invoice_date_utc + INTERVAL 720 HOUR
) AS returned
FROM dw_sales AS s
WHERE customer_id <> 'UNKNOWN' AND invoice_date_utc >= '2023-09-01' AND invoice_date_utc < '2023-12-01'
