WITH c AS (SELECT (SELECT count(*) FROM wh_sale) AS checked, (SELECT count(*) FROM wh_sale WHERE sale_id IS NULL OR date_key IS NULL OR product_key IS NULL OR store_key IS NULL OR revenue_aud IS NULL OR quantity IS NULL) AS failed)
SELECT 'NULL check on critical columns' AS check_name, 'dw.fact_sales' AS table_name, 'NULL_CHECK' AS check_type,
       CASE WHEN failed = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
       CAST(checked AS BIGINT) AS records_checked, CAST(failed AS BIGINT) AS records_failed,
       CAST(NULL AS VARCHAR) AS details
FROM c
