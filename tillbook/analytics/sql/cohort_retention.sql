-- The customers of each first-purchase month who buy in later months.
WITH lines AS (
    SELECT *, date_trunc('month', min(invoice_date_utc) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM dw_sales
    WHERE customer_id <> 'UNKNOWN'
), sizes AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM lines GROUP BY cohort_month
)
SELECT cohort_month, date_diff('month', cohort_month, invoice_date_utc)::INT AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size, active_customers / cohort_size AS retention,
       sum(gross_revenue)::DECIMAL(24, 2) AS gross_revenue
FROM lines JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
