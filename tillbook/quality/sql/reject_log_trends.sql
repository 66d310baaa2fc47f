-- Rejects per run, source and reason, and how many an earlier run had logged.
WITH marked AS (
    SELECT *, EXISTS (
        FROM dw_rejects AS earlier
        WHERE earlier.raw_payload = r.raw_payload AND earlier.process_date < r.process_date
          AND earlier.source_dataset IS NOT DISTINCT FROM r.source_dataset
    ) AS was_seen
    FROM dw_rejects AS r
)
SELECT process_date, source_dataset, reason, count(*) AS reject_count, count(*) FILTER (was_seen) AS seen_before,
       count(*) / sum(count(*)) OVER (PARTITION BY process_date) AS run_share
FROM marked
GROUP BY process_date, source_dataset, reason
