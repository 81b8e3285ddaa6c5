WITH new AS (
  SELECT DISTINCT upper(rtrim(product_id)) AS product_id FROM stage_product
  WHERE product_id IS NOT NULL
    AND upper(rtrim(product_id)) NOT IN (SELECT upper(rtrim(product_id)) FROM wh_product)
)
SELECT product_id, product_key, false AS is_new FROM wh_product
UNION ALL
SELECT product_id, CAST((SELECT max(product_key) FROM wh_product) + row_number() OVER (ORDER BY product_id) AS BIGINT), true
FROM new
