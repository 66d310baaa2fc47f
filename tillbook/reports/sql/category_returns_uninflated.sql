-- True amounts and returned percentage per category.
-- uses: true_cents
WITH cents AS (
    SELECT category, sum(gross) AS g, sum(returned) AS r
    FROM true_cents LEFT JOIN dw_products USING (product_code)
    GROUP BY category
)
SELECT category, (g * 0.01)::DECIMAL(24, 2) AS revenue_bruto, (r * 0.01)::DECIMAL(24, 2) AS valor_devuelto,
       (sign(r) * sign(g) * ((20000 * abs(r) + abs(g)) // nullif(2 * abs(g), 0)) * 0.01)::DECIMAL(24, 2)
           AS pct_devolucion
FROM cents
