-- The sets of two to four codes that enough invoices hold.
-- uses: basket_items
WITH threshold AS (
    SELECT greatest(5, max(invoice) / 10000) FROM basket_items
), twos AS (
    SELECT invoice, [a.product_code, b.product_code] AS codes
    FROM basket_items AS a JOIN basket_items AS b USING (invoice)
    WHERE a.product_code < b.product_code
    QUALIFY count(*) OVER (PARTITION BY a.product_code, b.product_code) >= (FROM threshold)
), threes AS (
    SELECT invoice, list_append(twos.codes, product_code) AS codes
    FROM twos JOIN basket_items USING (invoice)
    WHERE twos.codes[2] < product_code
    QUALIFY count(*) OVER (PARTITION BY twos.codes, product_code) >= (FROM threshold)
), fours AS (
    SELECT invoice, list_append(threes.codes, product_code) AS codes
    FROM threes JOIN basket_items USING (invoice)
    WHERE threes.codes[3] < product_code
    QUALIFY count(*) OVER (PARTITION BY threes.codes, product_code) >= (FROM threshold)
)
SELECT codes AS product_codes, len(codes)::INT AS set_size, count(*) AS invoice_count
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY codes
