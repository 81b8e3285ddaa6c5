WITH s AS (
  SELECT DISTINCT upper(rtrim(product_id)) AS nk, load_datetime, product_name, category, subcategory, brand, supplier_id, unit_cost_aud, unit_price_aud, weight_kg, country_of_origin, is_active,
    CASE WHEN regexp_full_match(trim(unit_cost_aud), '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(round(TRY_CAST(trim(unit_cost_aud) AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) END AS cost,
    CASE WHEN regexp_full_match(trim(unit_price_aud), '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(round(TRY_CAST(trim(unit_price_aud) AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) END AS new_price
  FROM stage_product
), accepted AS (
  SELECT nk, load_datetime, max(new_price) AS new_price
  FROM s
  WHERE nk IS NOT NULL AND nk <> '' AND cost IS NOT NULL AND new_price IS NOT NULL
  GROUP BY nk, load_datetime
  HAVING count(*) = 1
), d AS (
  SELECT *, lag(new_price) OVER (PARTITION BY nk ORDER BY load_datetime) AS before FROM accepted
), j AS (
  SELECT p.product_id, d.load_datetime, coalesce(d.before, p.unit_price_aud) AS old_price, d.new_price
  FROM d JOIN wh_product p ON upper(rtrim(p.product_id)) = d.nk
  WHERE d.new_price IS DISTINCT FROM coalesce(d.before, p.unit_price_aud)
)
SELECT product_id, load_datetime, old_price AS old_price_aud, new_price AS new_price_aud,
       CAST(new_price - old_price AS DECIMAL(11,2)) AS change_aud,
       CAST(CASE WHEN old_price <> 0 THEN CAST(sign(new_price - old_price) * sign(old_price) * ((2 * abs(CAST((new_price - old_price) * 100 AS HUGEINT) * 10000) + abs(CAST(old_price * 100 AS HUGEINT))) // (2 * abs(CAST(old_price * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(20,2)) AS change_pct
FROM j
