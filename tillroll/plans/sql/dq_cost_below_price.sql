WITH c AS (SELECT (SELECT count(*) FROM wh_product) AS checked, (SELECT count(*) FROM wh_product WHERE unit_cost_aud >= unit_price_aud) AS failed)
SELECT 'Cost < Price check' AS check_name, 'dw.dim_product' AS table_name, 'BUSINESS_RULE' AS check_type,
       CASE WHEN failed = 0 THEN 'PASS' ELSE 'WARN' END AS status,
       CAST(checked AS BIGINT) AS records_checked, CAST(failed AS BIGINT) AS records_failed,
       CAST(NULL AS VARCHAR) AS details
FROM c
