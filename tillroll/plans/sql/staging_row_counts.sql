SELECT 'staging.dim_date' AS tbl, CAST(count(*) AS BIGINT) AS rows FROM stage_date
UNION ALL SELECT 'staging.dim_supplier', count(*) FROM stage_supplier
UNION ALL SELECT 'staging.dim_product', count(*) FROM stage_product
UNION ALL SELECT 'staging.dim_store', count(*) FROM stage_store
UNION ALL SELECT 'staging.fact_sales', count(*) FROM stage_sale
