-- Each customer's runs of sales with gaps of at most 30 minutes.
WITH gaps AS (
    SELECT *, invoice_date_utc > lag(invoice_date_utc) OVER in_order + INTERVAL 30 MINUTE AS opens
    FROM dw_sales
    WHERE customer_id <> 'UNKNOWN'
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY invoice_date_utc, sale_id)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY invoice_date_utc, sale_id) AS session_no
    FROM gaps
)
SELECT customer_id, min(invoice_date_utc) AS session_start, max(invoice_date_utc) AS session_end,
       count(*) AS line_count, sum(gross_revenue)::DECIMAL(24, 2) AS gross_revenue
FROM numbered
GROUP BY customer_id, session_no
