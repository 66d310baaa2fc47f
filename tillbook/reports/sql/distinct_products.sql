-- The number of different codes sold.
SELECT count(*) AS total_codigos_unicos FROM (SELECT DISTINCT product_code FROM dw_sales)
