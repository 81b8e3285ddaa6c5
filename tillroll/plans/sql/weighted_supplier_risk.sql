WITH per AS (
  SELECT s.supplier_id, s.country, s.reliability_score, sum(f.cost_aud) AS cost
  FROM wh_supplier s
  LEFT JOIN wh_product p ON p.supplier_id = s.supplier_id
  LEFT JOIN wh_sale f ON f.product_key = p.product_key
  GROUP BY ALL
), kept AS (
  SELECT * FROM per WHERE cost IS NOT NULL AND reliability_score IS NOT NULL
), agg AS (
  SELECT country, false AS is_total, count(*) AS suppliers, sum(cost) AS cost,
         sum(cost * (1 - reliability_score)) AS w FROM kept GROUP BY country
  UNION ALL
  SELECT NULL, true, count(*), sum(cost), sum(cost * (1 - reliability_score)) FROM kept
)
SELECT country, is_total, CAST(suppliers AS BIGINT) AS suppliers,
       CAST(cost AS DECIMAL(22,2)) AS total_cost_aud,
       CAST(CASE WHEN cost <> 0 THEN CAST(sign(w) * sign(cost) * ((2 * abs(CAST(w * 10000 AS HUGEINT) * 100) + abs(CAST(cost * 100 AS HUGEINT))) // (2 * abs(CAST(cost * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.0001 END AS DECIMAL(20,4)) AS weighted_risk
FROM agg
