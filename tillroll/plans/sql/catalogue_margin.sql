WITH m AS (
  SELECT product_id, unit_cost_aud, unit_price_aud,
         CAST((unit_price_aud - unit_cost_aud) * 100 AS HUGEINT) * 10000 AS n,
         CAST(unit_price_aud * 100 AS HUGEINT) AS d
  FROM wh_product
), q AS (
  SELECT *, CASE WHEN d <> 0 THEN sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // (2 * abs(d))) END AS v FROM m
)
SELECT product_id, unit_cost_aud, unit_price_aud,
       CASE WHEN abs(v) <= 99999 THEN CAST(CAST(v AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) END AS margin_pct
FROM q
