-- One line per business key, preferring the history feed.
-- uses: winners_by_priority
SELECT * EXCLUDE (priority) FROM winners_by_priority WHERE priority = 'online_retail_ii'
