-- The runs of selling days with the same commonest price.
WITH days AS (
    SELECT product_code, invoice_date_utc::DATE AS day, unit_price
    FROM dw_sales
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY product_code, day ORDER BY count(*) DESC, unit_price) = 1
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY product_code ORDER BY day)
              - row_number() OVER (PARTITION BY product_code, unit_price ORDER BY day) AS island
    FROM days
)
SELECT product_code, min(day) AS first_day, max(day) AS last_day, unit_price, count(*) AS selling_days,
       lag(unit_price) OVER (PARTITION BY product_code ORDER BY min(day)) AS previous_price
FROM islands
GROUP BY product_code, unit_price, island
