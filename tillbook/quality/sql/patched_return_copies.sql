-- The undated returns that several runs stored.
WITH patched AS (
    SELECT *, row_number() OVER (
        PARTITION BY invoice_no, product_code, source_dataset ORDER BY process_date, return_id
    ) AS copy_no
    FROM dw_returns
    WHERE invoice_date_utc = process_date::TIMESTAMP
)
SELECT invoice_no, product_code, source_dataset, count(*) AS copies, min(process_date) AS first_run,
       max(process_date) AS last_run, arg_min(return_id, copy_no) AS first_return_id,
       (sum(quantity_returned) FILTER (copy_no > 1))::BIGINT AS excess_units,
       coalesce(sum(return_value) FILTER (copy_no > 1), 0)::DECIMAL(24, 2) AS excess_value
FROM patched
GROUP BY invoice_no, product_code, source_dataset
HAVING count(*) > 1
