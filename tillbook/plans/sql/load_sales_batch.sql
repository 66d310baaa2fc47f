-- The loaded sales table, without ids.
-- uses: loaded_facts
SELECT * EXCLUDE (fact, amount), amount AS gross_revenue FROM loaded_facts WHERE fact = 'sale'
