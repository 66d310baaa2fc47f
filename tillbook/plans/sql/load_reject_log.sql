-- The reject log after the run of 2024-01-15, without ids, payloads and times.
-- uses: transform_feeds, dedup_by_source_priority
SELECT process_date, source_dataset, reason,
       CASE WHEN json_valid(raw_payload) THEN json_extract_string(raw_payload, '$.invoice_no') END AS invoice_no
FROM dw_rejects
WHERE process_date <> DATE '2024-01-15'
UNION ALL
SELECT DATE '2024-01-15', source_dataset, reason, invoice_no FROM transform_feeds WHERE route = 'rejected'
UNION ALL
SELECT DATE '2024-01-15', source_dataset, 'invalid quantity', invoice_no
FROM dedup_by_source_priority
WHERE quantity IS NULL
