WITH v AS (
  SELECT 'stage_product' AS table_name, 'is_active' AS column_name, is_active AS raw_value FROM stage_product
  UNION ALL SELECT 'stage_store', 'is_active', is_active FROM stage_store
  UNION ALL SELECT 'stage_supplier', 'is_preferred', is_preferred FROM stage_supplier
  UNION ALL SELECT 'stage_date', 'is_weekend', is_weekend FROM stage_date
  UNION ALL SELECT 'stage_date', 'is_public_holiday', is_public_holiday FROM stage_date
  UNION ALL SELECT 'stage_date', 'is_eofy_month', is_eofy_month FROM stage_date
)
SELECT table_name, column_name, raw_value, coalesce(upper(rtrim(raw_value)) = 'Y', false) AS flag,
       CAST(count(*) AS BIGINT) AS occurrences
FROM v GROUP BY ALL
