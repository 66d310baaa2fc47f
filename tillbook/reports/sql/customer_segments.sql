-- Guests' sale lines beside everyone else's.
WITH sums AS (
    SELECT if(customer_id = 'UNKNOWN', 'sin_identificar', 'identificado') AS segmento, count(*) AS n,
           (100 * sum(gross_revenue))::HUGEINT AS cents
    FROM dw_sales
    GROUP BY ALL
)
SELECT segmento, n AS num_transacciones,
       (sign(cents) * ((2 * abs(cents) + n) // (2 * n)) * 0.01)::DECIMAL(14, 2) AS ticket_promedio,
       (cents * 0.01)::DECIMAL(24, 2) AS revenue_total
FROM sums
