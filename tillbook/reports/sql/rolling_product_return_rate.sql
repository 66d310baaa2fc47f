-- Each product's amounts over the trailing 28 days.
-- uses: product_days
WITH cents AS (
    SELECT d.product_code, d.day, (100 * sum(e.gross))::HUGEINT AS g, (100 * sum(e.returned))::HUGEINT AS r
    FROM product_days AS d
    JOIN product_days AS e ON e.product_code = d.product_code AND e.day BETWEEN d.day - 27 AND d.day
    GROUP BY 1, 2
)
SELECT product_code, day, (g * 0.01)::DECIMAL(24, 2) AS gross_28d, (r * 0.01)::DECIMAL(24, 2) AS returned_28d,
       (sign(r) * sign(g) * ((20000 * abs(r) + abs(g)) // nullif(2 * abs(g), 0)) * 0.0001)::DECIMAL(24, 4)
           AS return_rate
FROM cents
