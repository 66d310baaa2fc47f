-- The table, id, source and run date of every sale, return and logged reject.
SELECT 'sales' AS table_name, sale_id AS stored_id, source_dataset, process_date FROM dw_sales
UNION ALL
SELECT 'returns', return_id, source_dataset, process_date FROM dw_returns
UNION ALL
SELECT 'rejected_records', rejected_id, source_dataset, process_date FROM dw_rejects
