-- Recency, frequency and spend, each rated by the number of customers who are worse.
WITH customers AS (
    SELECT customer_id,
           ((SELECT max(invoice_date_utc)::DATE FROM dw_sales) - max(invoice_date_utc)::DATE)::INT AS recency_days,
           count(DISTINCT (invoice_no, invoice_date_utc, source_dataset)) AS invoice_count,
           sum(gross_revenue)::DECIMAL(24, 2) AS gross_revenue
    FROM dw_sales
    WHERE customer_id <> 'UNKNOWN'
    GROUP BY customer_id
)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY invoice_count) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY gross_revenue) - 1) // count(*) OVER ())::INT AS m_score
FROM customers
