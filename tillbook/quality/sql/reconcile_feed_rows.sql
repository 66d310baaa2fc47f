-- Where each source's raw lines end up.
-- uses: unify_feeds, dedup_by_source_priority, transform_feeds
WITH marks AS (
    SELECT source_dataset, 'arrived' AS mark FROM unify_feeds
    UNION ALL SELECT source_dataset, 'survived' FROM dedup_by_source_priority
    UNION ALL SELECT source_dataset, 'no quantity' FROM dedup_by_source_priority WHERE quantity IS NULL
    UNION ALL SELECT source_dataset, coalesce(reason, route) FROM transform_feeds
)
SELECT source_dataset, count(*) FILTER (mark = 'arrived') AS rows_in,
       rows_in - count(*) FILTER (mark = 'survived') AS duplicates,
       count(*) FILTER (mark = 'no quantity') AS no_quantity,
       count(*) FILTER (mark = 'return') AS return_lines,
       count(*) FILTER (mark = 'unit_price <= 0 en venta') AS rejected_price,
       count(*) FILTER (mark = 'fecha invalida o no convertible a UTC') AS rejected_date,
       count(*) FILTER (mark = 'product_code vacio') AS rejected_code,
       count(*) FILTER (mark = 'sale') AS sale_lines
FROM marks
GROUP BY source_dataset
