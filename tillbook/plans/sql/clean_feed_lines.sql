-- Typed and normalised lines. London is 0 or 1 hours ahead, so a clock time has up to two readings in UTC.
-- uses: unify_feeds, white_space
WITH stripped AS (
    SELECT *, trim(quantity, blanks) AS units, trim(unit_price, blanks) AS price, trim(invoice_date, blanks) AS clock
    FROM (SELECT *, (FROM white_space) AS blanks FROM unify_feeds)
), typed AS (
    SELECT invoice_no,
           upper(replace(trim(product_code, blanks), 'ß', 'ss')) AS product_code,
           description,
           CASE WHEN regexp_full_match(units, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN TRY_CAST(TRY_CAST(units AS DECIMAL(38, 20)) AS DECIMAL(18, 6)) END AS quantity,
           CASE WHEN regexp_full_match(clock, '(\d\d?/\d\d?/\d{4}|\d{4}-\d\d-\d\d) \d\d?:\d\d(:\d\d)?')
                THEN try_strptime(clock, ['%d/%m/%Y %H:%M', '%d/%m/%Y %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S'])
           END AS invoice_date,
           CASE WHEN regexp_full_match(price, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN TRY_CAST(TRY_CAST(price AS DECIMAL(38, 20)) AS DECIMAL(18, 6)) END AS unit_price,
           CASE WHEN trim(customer_id, blanks) <> '' THEN customer_id ELSE 'UNKNOWN' END AS customer_id,
           country,
           source_dataset
    FROM stripped
), read_in_utc AS (
    SELECT *, [utc FOR utc IN [invoice_date, invoice_date - INTERVAL 1 HOUR]
               IF timezone('Europe/London', timezone('UTC', utc)) = invoice_date] AS readings
    FROM typed
)
SELECT * EXCLUDE (readings), CASE WHEN len(readings) = 1 THEN readings[1] END AS invoice_date_utc
FROM read_in_utc
