SELECT CAST(count(*) FILTER (WHERE status = 'PASS') AS BIGINT) AS passed,
       CAST(count(*) FILTER (WHERE status = 'FAIL') AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE status = 'WARN') AS BIGINT) AS warned,
       CAST(count(*) AS BIGINT) AS checks
FROM check_log
WHERE run_datetime >= (SELECT max(run_datetime) FROM check_log) - INTERVAL 10 SECOND
