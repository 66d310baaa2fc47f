-- Products by their cumulative share of revenue.
WITH revenue AS (SELECT product_code, sum(gross_revenue)::DECIMAL(24, 2) AS gross_revenue FROM dw_sales GROUP BY 1),
ranked AS (
    SELECT *, row_number() OVER best_first AS rank_no,
           (sum(gross_revenue) OVER best_first)::DECIMAL(24, 2) AS cumulative_revenue,
           sum(gross_revenue) OVER () AS whole
    FROM revenue
    WINDOW best_first AS (ORDER BY gross_revenue DESC, product_code)
)
SELECT * EXCLUDE (whole),
       CASE WHEN cumulative_revenue - gross_revenue < 0.80 * whole THEN 'A'
            WHEN cumulative_revenue - gross_revenue < 0.95 * whole THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
