-- The logged lines that are valid sales once dd.mm.yyyy is accepted as a date.
-- uses: white_space, missing_markers
WITH payloads AS (
    SELECT *, (FROM white_space) AS blanks, (FROM missing_markers) AS markers,
           CASE WHEN json_valid(raw_payload) THEN json_extract_string(raw_payload, [
               '$.invoice_no', '$.product_code', '$.quantity', '$.unit_price', '$.invoice_date', '$.customer_id',
               '$.country'
           ]) END AS fields
    FROM dw_rejects
    WHERE reason = 'fecha invalida o no convertible a UTC'
), blanked AS (
    SELECT *, [CASE WHEN NOT list_contains(markers, field) THEN field END FOR field IN fields] AS f FROM payloads
), typed AS (
    SELECT f[1] AS invoice_no, upper(replace(trim(f[2], blanks), 'ß', 'ss')) AS product_code,
           [CASE WHEN regexp_full_match(number, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 THEN TRY_CAST(TRY_CAST(number AS DECIMAL(38, 20)) AS DECIMAL(18, 6)) END
            FOR number IN [trim(f[3], blanks), trim(f[4], blanks)]] AS numbers,
           regexp_replace(trim(f[5], blanks), '^(\d\d)\.(\d\d)\.', '\1/\2/') AS clock,
           CASE WHEN regexp_full_match(clock, '(\d\d?/\d\d?/\d{4}|\d{4}-\d\d-\d\d) \d\d?:\d\d(:\d\d)?')
                THEN try_strptime(clock, ['%d/%m/%Y %H:%M', '%d/%m/%Y %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S'])
           END AS london,
           CASE WHEN trim(f[6], blanks) <> '' THEN f[6] ELSE 'UNKNOWN' END AS customer_id,
           f[7] AS country, source_dataset, rejected_id
    FROM blanked
), read_in_utc AS (
    SELECT *, [utc FOR utc IN [london, london - INTERVAL 1 HOUR]
               IF timezone('Europe/London', timezone('UTC', utc)) = london] AS readings
    FROM typed
)
SELECT invoice_no, product_code, readings[1] AS invoice_date_utc, numbers[1] AS quantity, numbers[2] AS unit_price,
       customer_id, country, source_dataset, rejected_id, count(*) OVER same_line AS times_logged
FROM read_in_utc
WHERE len(readings) = 1 AND invoice_no IS NOT NULL AND product_code <> '' AND numbers[1] > 0 AND numbers[2] > 0
WINDOW same_line AS (PARTITION BY invoice_no, product_code, readings[1])
QUALIFY rejected_id = max(rejected_id) OVER same_line
