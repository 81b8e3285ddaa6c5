WITH g AS (
  SELECT d.year, d.month, p.category, f.channel, sum(f.revenue_aud) AS rev
  FROM wh_sale f
  JOIN wh_date d ON d.date_key = f.date_key
  JOIN wh_product p ON p.product_key = f.product_key
  GROUP BY ALL
), w AS (
  SELECT *,
    CAST(sum(rev) OVER win * 100 AS HUGEINT) AS roll_c, count(rev) OVER win AS roll_n
  FROM g
  WINDOW win AS (PARTITION BY category, channel ORDER BY year * 12 + month
                 RANGE BETWEEN 2 PRECEDING AND CURRENT ROW)
)
SELECT year, month, category, channel, CAST(rev AS DECIMAL(22,2)) AS revenue_aud,
       CAST(CASE WHEN roll_n > 0 THEN CAST(sign(roll_c) * ((2 * abs(roll_c) + roll_n) // (2 * roll_n)) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(26,2)) AS rolling_3m_avg_revenue
FROM w
