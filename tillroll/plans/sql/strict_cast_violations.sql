WITH v AS (
  SELECT 'stage_sale' AS table_name, 'date_id' AS column_name, date_id AS value FROM stage_sale
  UNION ALL SELECT 'stage_sale', 'quantity', quantity FROM stage_sale
  UNION ALL SELECT 'stage_date', 'day', day FROM stage_date WHERE regexp_full_match(trim(date_id), '[+-]?[0-9]+') AND TRY_CAST(trim(date_id) AS INTEGER) IS NOT NULL
  UNION ALL SELECT 'stage_date', 'month', month FROM stage_date WHERE regexp_full_match(trim(date_id), '[+-]?[0-9]+') AND TRY_CAST(trim(date_id) AS INTEGER) IS NOT NULL
  UNION ALL SELECT 'stage_date', 'year', year FROM stage_date WHERE regexp_full_match(trim(date_id), '[+-]?[0-9]+') AND TRY_CAST(trim(date_id) AS INTEGER) IS NOT NULL
  UNION ALL SELECT 'stage_date', 'week_of_year', week_of_year FROM stage_date WHERE regexp_full_match(trim(date_id), '[+-]?[0-9]+') AND TRY_CAST(trim(date_id) AS INTEGER) IS NOT NULL
  UNION ALL SELECT 'stage_date', 'date', date FROM stage_date WHERE regexp_full_match(trim(date_id), '[+-]?[0-9]+') AND TRY_CAST(trim(date_id) AS INTEGER) IS NOT NULL
)
SELECT table_name, column_name, value, CAST(count(*) AS BIGINT) AS occurrences
FROM v
WHERE value IS NOT NULL AND NOT coalesce(CASE WHEN column_name = 'date'
        THEN regexp_full_match(trim(value), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(trim(value), '%Y-%m-%d') IS NOT NULL
        ELSE regexp_full_match(trim(value), '[+-]?[0-9]+') AND TRY_CAST(trim(value) AS INTEGER) IS NOT NULL END, false)
GROUP BY ALL
