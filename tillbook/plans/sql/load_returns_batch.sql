-- The loaded returns table, without ids.
-- uses: loaded_facts
SELECT * EXCLUDE (fact, quantity, amount, net_revenue), quantity AS quantity_returned, amount AS return_value
FROM loaded_facts
WHERE fact = 'return'
