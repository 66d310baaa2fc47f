-- Each country's revenue in every month, against a month and a year earlier.
WITH dated AS (
    SELECT country, date_trunc('month', invoice_date_utc)::DATE AS month, gross_revenue FROM dw_sales
), calendar AS (
    SELECT country, unnest(months)::DATE AS month, 0 AS gross_revenue
    FROM (SELECT DISTINCT country, (SELECT generate_series(min(month), max(month), INTERVAL 1 MONTH) FROM dated) AS months
          FROM dated)
), monthly AS (
    SELECT country, month, sum(gross_revenue)::DECIMAL(24, 2) AS gross_revenue
    FROM (FROM dated UNION ALL FROM calendar)
    GROUP BY country, month
)
SELECT *, (sum(gross_revenue) OVER (PARTITION BY country, year(month) ORDER BY month))::DECIMAL(24, 2) AS year_to_date,
       gross_revenue / nullif(lag(gross_revenue) OVER by_month, 0) AS month_ratio,
       gross_revenue / nullif(lag(gross_revenue, 12) OVER by_month, 0) AS year_ratio
FROM monthly
WINDOW by_month AS (PARTITION BY country ORDER BY month)
