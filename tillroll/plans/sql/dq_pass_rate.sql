WITH stamps AS (
  SELECT run_datetime, count(*) AS n, count(*) FILTER (WHERE status = 'PASS') AS passed,
         sum(records_failed) AS failed
  FROM check_log GROUP BY run_datetime
), marked AS (
  SELECT *, CASE WHEN lag(run_datetime) OVER (ORDER BY run_datetime) IS NULL
                   OR run_datetime - lag(run_datetime) OVER (ORDER BY run_datetime) > INTERVAL 60 SECOND
                 THEN 1 ELSE 0 END AS starts
  FROM stamps
), runs AS (
  SELECT *, sum(starts) OVER (ORDER BY run_datetime ROWS UNBOUNDED PRECEDING) AS run FROM marked
), per AS (
  SELECT min(run_datetime) AS run_start, sum(n) AS checks, sum(passed) AS passed,
         coalesce(sum(failed), 0) AS records_failed
  FROM runs GROUP BY run
)
SELECT run_start, CAST(checks AS BIGINT) AS checks, CAST(passed AS BIGINT) AS passed,
       CAST(CAST((2 * CAST(passed AS HUGEINT) * 10000 + checks) // (2 * checks) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) AS pass_rate_pct,
       CAST(records_failed AS BIGINT) AS records_failed
FROM per
