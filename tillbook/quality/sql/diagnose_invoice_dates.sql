-- What becomes of each source's invoice dates. London's clocks go forward in spring and back in autumn.
-- uses: unify_feeds, clean_feed_lines
WITH outcomes AS (
    SELECT source_dataset, 1 AS weight, invoice_date AS london, invoice_date_utc AS utc,
           CASE WHEN invoice_date IS NULL THEN 'unreadable'
                WHEN invoice_date_utc IS NOT NULL THEN 'converted'
                WHEN month(invoice_date) < 7 THEN 'skipped'
                ELSE 'repeated' END AS outcome
    FROM clean_feed_lines
    UNION ALL
    -- Cleaning can't tell a missing date from an unreadable one, so those lines are moved over here.
    SELECT source_dataset, unnest([1, -1]), NULL, NULL, unnest(['missing', 'unreadable'])
    FROM unify_feeds
    WHERE invoice_date IS NULL
)
SELECT source_dataset, outcome, sum(weight)::BIGINT AS line_count,
       count(*) FILTER (day(london) <> day(utc)) AS day_shifted,
       count(*) FILTER (month(london) <> month(utc)) AS month_shifted
FROM outcomes
GROUP BY source_dataset, outcome
HAVING line_count > 0
