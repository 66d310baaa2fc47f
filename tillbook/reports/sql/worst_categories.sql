-- Categories ranked by their returned percentage.
-- uses: category_revenue_returns
SELECT (row_number() OVER (ORDER BY pct_devolucion DESC NULLS FIRST, category))::INT AS rank_no, *
FROM category_revenue_returns
ORDER BY rank_no
