-- The stream ends with the same winners as the batch job.
-- uses: dedup_by_source_priority
FROM dedup_by_source_priority
