WITH lines AS (
  SELECT date_id, date, day, month, month_name, quarter, year, financial_year, week_of_year,
         day_of_week, is_weekend, is_public_holiday, is_eofy_month, season
  FROM stage_date GROUP BY ALL
), used AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(date_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(date_id) AS INTEGER) END AS date_key,
    CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(try_strptime(trim(date), '%Y-%m-%d') AS DATE) END AS full_date_p,
    CASE WHEN regexp_full_match(trim(day), '[+-]?[0-9]+') THEN TRY_CAST(trim(day) AS SMALLINT) END AS day_p,
    CASE WHEN regexp_full_match(trim(month), '[+-]?[0-9]+') THEN TRY_CAST(trim(month) AS SMALLINT) END AS month_p,
    CASE WHEN regexp_full_match(trim(year), '[+-]?[0-9]+') THEN TRY_CAST(trim(year) AS SMALLINT) END AS year_p,
    CASE WHEN regexp_full_match(trim(week_of_year), '[+-]?[0-9]+') THEN TRY_CAST(trim(week_of_year) AS SMALLINT) END AS week_p
  FROM lines
), new AS (
  SELECT *, count(*) OVER (PARTITION BY date_key) AS v FROM used
  WHERE date_key IS NOT NULL AND date_key NOT IN (SELECT date_key FROM wh_date)
)
SELECT date_key, full_date, day, month, month_name, quarter, year, financial_year, week_of_year,
       day_of_week, is_weekend, is_public_holiday, is_eofy_month, season FROM wh_date
UNION ALL
SELECT date_key, full_date_p, day_p, month_p, month_name, quarter, year_p, financial_year, week_p,
       day_of_week, coalesce(upper(rtrim(is_weekend)) = 'Y', false),
       coalesce(upper(rtrim(is_public_holiday)) = 'Y', false),
       coalesce(upper(rtrim(is_eofy_month)) = 'Y', false), season
FROM new
WHERE v = 1 AND full_date_p IS NOT NULL AND day_p IS NOT NULL AND month_p IS NOT NULL
  AND year_p IS NOT NULL AND week_p IS NOT NULL
