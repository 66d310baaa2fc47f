-- The sales whose stored net isn't gross less the product's returns of that day.
WITH due AS (
    SELECT *, (SELECT coalesce(sum(return_value), 0)::DECIMAL(24, 2)
               FROM dw_returns AS r
               WHERE r.product_code = s.product_code AND r.invoice_date_utc::DATE = s.invoice_date_utc::DATE
              ) AS day_returns
    FROM dw_sales AS s
)
SELECT sale_id, product_code, day_returns, net_revenue AS old_net,
       (gross_revenue - day_returns)::DECIMAL(24, 2) AS new_net
FROM due
WHERE old_net IS DISTINCT FROM new_net
