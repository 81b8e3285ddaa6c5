WITH c AS (SELECT (SELECT count(*) FROM wh_sale) AS checked, (SELECT count(*) FROM wh_sale WHERE discount_pct < 0 OR discount_pct > 100) AS failed)
SELECT 'Discount % range check' AS check_name, 'dw.fact_sales' AS table_name, 'BUSINESS_RULE' AS check_type,
       CASE WHEN failed = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
       CAST(checked AS BIGINT) AS records_checked, CAST(failed AS BIGINT) AS records_failed,
       CAST(NULL AS VARCHAR) AS details
FROM c
