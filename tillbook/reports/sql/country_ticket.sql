-- Sale lines and their mean value per country.
WITH sums AS (SELECT country, count(*) AS n, (100 * sum(gross_revenue))::HUGEINT AS cents FROM dw_sales GROUP BY ALL)
SELECT country, n AS num_transacciones,
       (sign(cents) * ((2 * abs(cents) + n) // (2 * n)) * 0.01)::DECIMAL(14, 2) AS ticket_promedio
FROM sums
ORDER BY n DESC, country
