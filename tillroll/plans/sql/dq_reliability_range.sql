WITH c AS (SELECT (SELECT count(*) FROM wh_supplier) AS checked, (SELECT count(*) FROM wh_supplier WHERE reliability_score < 0 OR reliability_score > 1) AS failed)
SELECT 'Supplier reliability score range' AS check_name, 'dw.dim_supplier' AS table_name, 'BUSINESS_RULE' AS check_type,
       CASE WHEN failed = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
       CAST(checked AS BIGINT) AS records_checked, CAST(failed AS BIGINT) AS records_failed,
       CAST(NULL AS VARCHAR) AS details
FROM c
