WITH v AS (
  SELECT 'wh_sale' AS table_name, 'not_null' AS rule, 'sale_id' AS column_name, count(*) FILTER (WHERE sale_id IS NULL) AS violations FROM wh_sale
  UNION ALL SELECT 'wh_sale', 'not_null', 'date_key', count(*) FILTER (WHERE date_key IS NULL) FROM wh_sale
  UNION ALL SELECT 'wh_sale', 'not_null', 'product_key', count(*) FILTER (WHERE product_key IS NULL) FROM wh_sale
  UNION ALL SELECT 'wh_sale', 'not_null', 'store_key', count(*) FILTER (WHERE store_key IS NULL) FROM wh_sale
  UNION ALL SELECT 'wh_sale', 'not_null', 'channel', count(*) FILTER (WHERE channel IS NULL) FROM wh_sale
  UNION ALL SELECT 'wh_sale', 'not_null', 'quantity', count(*) FILTER (WHERE quantity IS NULL) FROM wh_sale
  UNION ALL SELECT 'wh_sale', 'not_null', 'unit_price_aud', count(*) FILTER (WHERE unit_price_aud IS NULL) FROM wh_sale
  UNION ALL SELECT 'wh_sale', 'not_null', 'discount_pct', count(*) FILTER (WHERE discount_pct IS NULL) FROM wh_sale
  UNION ALL SELECT 'wh_sale', 'not_null', 'net_unit_price', count(*) FILTER (WHERE net_unit_price IS NULL) FROM wh_sale
  UNION ALL SELECT 'wh_sale', 'not_null', 'revenue_aud', count(*) FILTER (WHERE revenue_aud IS NULL) FROM wh_sale
  UNION ALL SELECT 'wh_sale', 'not_null', 'cost_aud', count(*) FILTER (WHERE cost_aud IS NULL) FROM wh_sale
  UNION ALL SELECT 'wh_sale', 'not_null', 'gross_profit_aud', count(*) FILTER (WHERE gross_profit_aud IS NULL) FROM wh_sale
  UNION ALL SELECT 'wh_sale', 'not_null', 'gst_aud', count(*) FILTER (WHERE gst_aud IS NULL) FROM wh_sale
  UNION ALL SELECT 'wh_sale', 'length', 'sale_id', count(*) FILTER (WHERE length(sale_id) > 20) FROM wh_sale
  UNION ALL SELECT 'wh_product', 'length', 'product_name', count(*) FILTER (WHERE length(product_name) > 200) FROM wh_product
  UNION ALL SELECT 'wh_store', 'length', 'store_name', count(*) FILTER (WHERE length(store_name) > 200) FROM wh_store
  UNION ALL SELECT 'wh_store', 'length', 'state', count(*) FILTER (WHERE length(state) > 3) FROM wh_store
  UNION ALL SELECT 'wh_sale', 'unique', 'sale_id', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM wh_sale WHERE sale_id IS NOT NULL GROUP BY sale_id HAVING count(*) > 1)
  UNION ALL SELECT 'wh_product', 'unique', 'product_id', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM wh_product WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1)
  UNION ALL SELECT 'wh_store', 'unique', 'store_id', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM wh_store WHERE store_id IS NOT NULL GROUP BY store_id HAVING count(*) > 1)
  UNION ALL SELECT 'wh_supplier', 'unique', 'supplier_id', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM wh_supplier WHERE supplier_id IS NOT NULL GROUP BY supplier_id HAVING count(*) > 1)
  UNION ALL SELECT 'wh_date', 'unique', 'date_key', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM wh_date WHERE date_key IS NOT NULL GROUP BY date_key HAVING count(*) > 1)
  UNION ALL SELECT 'wh_sale', 'foreign_key', 'date_key', count(*) FROM wh_sale f WHERE f.date_key IS NOT NULL AND f.date_key NOT IN (SELECT date_key FROM wh_date)
  UNION ALL SELECT 'wh_sale', 'foreign_key', 'product_key', count(*) FROM wh_sale f WHERE f.product_key IS NOT NULL AND f.product_key NOT IN (SELECT product_key FROM wh_product)
  UNION ALL SELECT 'wh_sale', 'foreign_key', 'store_key', count(*) FROM wh_sale f WHERE f.store_key IS NOT NULL AND f.store_key NOT IN (SELECT store_key FROM wh_store)
)
SELECT table_name, rule, column_name, CAST(violations AS BIGINT) AS violations FROM v WHERE violations > 0
