SELECT check_name, table_name, check_type, status,
       CAST(records_checked AS BIGINT) AS records_checked,
       CAST(records_failed AS BIGINT) AS records_failed,
       CAST(CASE WHEN records_checked > 0 AND records_failed IS NOT NULL
                 THEN CAST(sign(records_failed) * ((2 * abs(CAST(records_failed AS HUGEINT) * 10000) + records_checked) // (2 * records_checked)) AS DECIMAL(38,0)) * 0.01
                 ELSE 0 END AS DECIMAL(5,2)) AS failure_pct,
       details, run_datetime
FROM check_log
WHERE run_datetime = (SELECT max(run_datetime) FROM check_log)
