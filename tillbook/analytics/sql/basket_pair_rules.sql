-- The ordered pairs of codes that share at least five invoices.
-- uses: basket_items
WITH items AS (SELECT *, count(*) OVER (PARTITION BY product_code) AS support FROM basket_items)
SELECT a.product_code, b.product_code AS other_code, count(*) AS together, count(*) / a.support AS confidence,
       count(*) / a.support / (b.support / (SELECT max(invoice) FROM items)) AS lift
FROM items AS a JOIN items AS b ON a.invoice = b.invoice AND a.product_code <> b.product_code
GROUP BY a.product_code, b.product_code, a.support, b.support
HAVING count(*) >= 5
