-- From gross less returns to the stored net, per month.
-- uses: product_days
SELECT date_trunc('month', day)::DATE AS month, sum(gross)::DECIMAL(24, 2) AS gross_revenue,
       sum(returned)::DECIMAL(24, 2) AS return_value, sum(gross - returned)::DECIMAL(24, 2) AS true_net,
       sum(net)::DECIMAL(24, 2) AS stored_net,
       sum(if(sale_count = 0, returned, 0))::DECIMAL(24, 2) AS never_subtracted,
       sum(returned * greatest(sale_count - 1, 0))::DECIMAL(24, 2) AS subtracted_again,
       sum(net - (gross - sale_count * returned))::DECIMAL(24, 2) AS unexplained
FROM product_days
GROUP BY 1
