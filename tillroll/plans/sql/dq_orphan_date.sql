WITH c AS (SELECT (SELECT count(*) FROM wh_sale) AS checked, (SELECT count(*) FROM wh_sale f LEFT JOIN wh_date d ON d.date_key = f.date_key WHERE d.date_key IS NULL) AS failed)
SELECT 'Orphan date_key check' AS check_name, 'dw.fact_sales' AS table_name, 'REF_INTEGRITY' AS check_type,
       CASE WHEN failed = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
       CAST(checked AS BIGINT) AS records_checked, CAST(failed AS BIGINT) AS records_failed,
       CAST(NULL AS VARCHAR) AS details
FROM c
