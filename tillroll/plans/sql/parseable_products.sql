WITH p AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(unit_cost_aud), '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(round(TRY_CAST(trim(unit_cost_aud) AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) END AS cost,
    CASE WHEN regexp_full_match(trim(unit_price_aud), '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(round(TRY_CAST(trim(unit_price_aud) AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) END AS price
  FROM stage_product
), r AS (
  SELECT *, CASE WHEN product_id IS NULL THEN 'missing_key' WHEN cost IS NULL THEN 'bad_cost'
                 WHEN price IS NULL THEN 'bad_price' END AS reason
  FROM p
)
SELECT product_id, product_name, category, subcategory, brand, supplier_id, unit_cost_aud,
       unit_price_aud, weight_kg, country_of_origin, is_active, load_datetime,
       reason IS NULL AS accepted, reason
FROM r
