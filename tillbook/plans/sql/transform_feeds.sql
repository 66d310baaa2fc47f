-- The curated lines when the history feed has priority.
-- uses: routes_by_priority
SELECT * EXCLUDE (priority) FROM routes_by_priority WHERE priority = 'online_retail_ii'
