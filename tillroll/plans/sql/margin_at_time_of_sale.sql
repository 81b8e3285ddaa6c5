WITH priced AS (
  SELECT d.year, d.month, p.category, f.revenue_aud AS revenue, f.quantity,
         (SELECT w.unit_cost_aud FROM wh_price w
          WHERE w.product_key = f.product_key AND w.valid_from <= d.full_date
            AND (w.valid_to IS NULL OR w.valid_to >= d.full_date)
          ORDER BY w.valid_from DESC, w.price_key DESC LIMIT 1) AS cost
  FROM wh_sale f
  JOIN wh_date d ON d.date_key = f.date_key
  JOIN wh_product p ON p.product_key = f.product_key
  WHERE f.revenue_aud IS NOT NULL AND f.quantity IS NOT NULL
), m AS (
  SELECT year, month, category, sum(revenue) FILTER (cost IS NOT NULL) AS rev, sum(quantity * cost) AS cost,
         count(*) FILTER (cost IS NULL) AS unpriced_rows
  FROM priced GROUP BY ALL
), c AS (
  SELECT *, CAST((rev - cost) * 100 AS HUGEINT) * 10000 AS n, CAST(rev * 100 AS HUGEINT) AS d FROM m
)
SELECT year, month, category, CAST(rev AS DECIMAL(22,2)) AS revenue_aud, CAST(cost AS DECIMAL(22,2)) AS cost_at_sale_aud,
       CAST(CASE WHEN d <> 0 THEN CAST(sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // (2 * abs(d))) AS DECIMAL(38,0)) * 0.01 END
            AS DECIMAL(20,2)) AS margin_pct,
       unpriced_rows
FROM c
