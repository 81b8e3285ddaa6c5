WITH span AS (SELECT min(full_date) AS lo, max(full_date) AS hi FROM wh_date),
days AS (SELECT CAST(d AS DATE) AS d FROM span, generate_series(span.lo, span.hi, INTERVAL 1 DAY) t(d))
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS full_date,
       CAST(day(d) AS SMALLINT) AS day, CAST(month(d) AS SMALLINT) AS month,
       strftime(d, '%B') AS month_name, 'Q' || CAST(quarter(d) AS VARCHAR) AS quarter,
       CAST(year(d) AS SMALLINT) AS year,
       CASE WHEN month(d) >= 7 THEN 'FY' || CAST(year(d) AS VARCHAR) || '/' || lpad(CAST((year(d) + 1) % 100 AS VARCHAR), 2, '0')
            ELSE 'FY' || CAST(year(d) - 1 AS VARCHAR) || '/' || lpad(CAST(year(d) % 100 AS VARCHAR), 2, '0') END AS financial_year,
       CAST(weekofyear(d) AS SMALLINT) AS week_of_year, strftime(d, '%A') AS day_of_week,
       dayofweek(d) IN (0, 6) AS is_weekend,
       strftime(d, '%m-%d') IN ('01-01', '01-26', '04-25', '12-25', '12-26') AS is_public_holiday,
       month(d) = 6 AS is_eofy_month,
       CASE WHEN month(d) IN (12, 1, 2) THEN 'Summer' WHEN month(d) IN (3, 4, 5) THEN 'Autumn'
            WHEN month(d) IN (6, 7, 8) THEN 'Winter' ELSE 'Spring' END AS season
FROM days
