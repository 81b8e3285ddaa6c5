WITH c AS (SELECT (SELECT count(*) FROM wh_sale) AS checked, (SELECT count(*) FROM (SELECT sale_id FROM wh_sale WHERE sale_id IS NOT NULL GROUP BY sale_id HAVING count(*) > 1)) AS failed)
SELECT 'Duplicate sale_id check' AS check_name, 'dw.fact_sales' AS table_name, 'DUPLICATE' AS check_type,
       CASE WHEN failed = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
       CAST(checked AS BIGINT) AS records_checked, CAST(failed AS BIGINT) AS records_failed,
       CAST(NULL AS VARCHAR) AS details
FROM c
