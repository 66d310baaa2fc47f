-- The ten products with the highest return rate over sale-return pairs.
-- uses: paired_cents
SELECT product_code, gross::DECIMAL(36, 0) * 0.01 AS revenue_bruto, returned::DECIMAL(36, 0) * 0.01 AS valor_devuelto,
       (sign(returned) * ((20000 * abs(returned) + gross) // (2 * gross)) * 0.0001)::DECIMAL(24, 4) AS tasa_devolucion
FROM paired_cents
WHERE gross > 0
ORDER BY tasa_devolucion DESC, product_code
LIMIT 10
