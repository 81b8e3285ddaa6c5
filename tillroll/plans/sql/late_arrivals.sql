WITH d AS (
  SELECT load_datetime, try_strptime(trim(date_id), '%Y%m%d')::DATE AS day
  FROM stage_sale WHERE regexp_full_match(trim(date_id), '[0-9]{8}')
)
SELECT load_datetime, CAST(count(*) AS BIGINT) AS dated_lines,
       CAST(count(*) FILTER (WHERE date_diff('day', day, CAST(load_datetime AS DATE)) > 30) AS BIGINT) AS late_lines,
       min(day) AS oldest_sale_date
FROM d WHERE day IS NOT NULL GROUP BY load_datetime
