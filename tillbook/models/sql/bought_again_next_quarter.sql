-- Whether each customer who bought before October 2023 bought again in that year's last quarter.
SELECT customer_id, bool_or(invoice_date_utc >= '2023-10-01' AND invoice_date_utc < '2024-01-01') AS bought_again
FROM dw_sales
WHERE customer_id <> 'UNKNOWN'
GROUP BY customer_id
HAVING min(invoice_date_utc) < '2023-10-01'
