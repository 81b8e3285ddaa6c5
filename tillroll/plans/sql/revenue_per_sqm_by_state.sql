WITH per_store AS (
  SELECT s.store_key, rtrim(s.state) AS state, s.floor_area_sqm, sum(f.revenue_aud) AS rev
  FROM wh_store s LEFT JOIN wh_sale f ON f.store_key = s.store_key
  GROUP BY ALL
), st AS (
  SELECT state, count(*) AS stores, sum(rev) AS rev, sum(floor_area_sqm) AS area
  FROM per_store GROUP BY state
)
SELECT state, CAST(stores AS BIGINT) AS stores, CAST(rev AS DECIMAL(22,2)) AS revenue,
       CAST(area AS BIGINT) AS floor_area_sqm,
       CAST(CASE WHEN area <> 0 THEN CAST(sign(rev) * ((2 * abs(CAST(rev * 100 AS HUGEINT)) + area) // (2 * area)) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(30,2)) AS revenue_per_sqm
FROM st
