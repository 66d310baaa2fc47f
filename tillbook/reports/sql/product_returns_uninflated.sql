-- All sold products ranked by their true return rate.
-- uses: true_cents
WITH rates AS (
    SELECT product_code, category, (gross * 0.01)::DECIMAL(24, 2) AS revenue_bruto,
           (returned * 0.01)::DECIMAL(24, 2) AS valor_devuelto,
           (sign(returned) * ((20000 * abs(returned) + gross) // (2 * gross)) * 0.0001)::DECIMAL(24, 4)
               AS tasa_devolucion
    FROM true_cents LEFT JOIN dw_products USING (product_code)
    WHERE gross > 0
)
SELECT *, rank() OVER (ORDER BY tasa_devolucion DESC) AS rank_no FROM rates
