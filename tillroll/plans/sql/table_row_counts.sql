SELECT 'fact_sales' AS tbl, CAST(count(*) AS BIGINT) AS rows FROM wh_sale
UNION ALL SELECT 'dim_product', count(*) FROM wh_product
UNION ALL SELECT 'dim_store', count(*) FROM wh_store
UNION ALL SELECT 'dim_date', count(*) FROM wh_date
UNION ALL SELECT 'dim_supplier', count(*) FROM wh_supplier
