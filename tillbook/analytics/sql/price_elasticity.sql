-- The slope of centred log quantity on centred log price, per category.
WITH centred AS (
    SELECT product_code, ln(unit_price) - avg(ln(unit_price)) OVER product AS x,
           ln(quantity) - avg(ln(quantity)) OVER product AS y, count(DISTINCT unit_price) OVER product AS prices
    FROM dw_sales
    WHERE quantity > 0 AND unit_price > 0
    WINDOW product AS (PARTITION BY product_code)
)
SELECT category, count(*) AS line_count, count(DISTINCT product_code) FILTER (prices > 1) AS varied_products,
       CASE WHEN varied_products > 0 THEN sum(x * y) / sum(x * x) END AS elasticity
FROM centred LEFT JOIN dw_products USING (product_code)
GROUP BY category
