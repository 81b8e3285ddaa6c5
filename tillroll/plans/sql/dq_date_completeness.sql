WITH s AS (
  SELECT CAST(date_diff('day', min(full_date), max(full_date)) + 1 AS BIGINT) AS expected,
         count(*) AS n FROM wh_date
)
SELECT 'Date dimension completeness' AS check_name, 'dw.dim_date' AS table_name,
       'ROW_COUNT' AS check_type,
       CASE WHEN expected - n = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
       expected AS records_checked, CAST(expected - n AS BIGINT) AS records_failed,
       'Expected ' || CAST(expected AS VARCHAR) || ' days, found ' || CAST(CASE WHEN expected IS NOT NULL THEN n END AS VARCHAR) AS details
FROM s
