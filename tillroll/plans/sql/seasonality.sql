WITH g AS (
  SELECT d.year, d.month, d.month_name, d.season, d.is_public_holiday, d.is_weekend,
         d.is_eofy_month, p.category, f.channel,
         count(DISTINCT f.sale_id) AS transactions, sum(f.revenue_aud) AS rev,
         CAST(sum(f.revenue_aud) * 100 AS HUGEINT) AS rev_c, count(f.revenue_aud) AS rev_n,
         CAST(sum(f.quantity) AS BIGINT) AS units_sold
  FROM wh_sale f
  JOIN wh_date d ON d.date_key = f.date_key
  JOIN wh_product p ON p.product_key = f.product_key
  GROUP BY ALL
), w AS (
  SELECT *,
    CAST(sum(rev) OVER win * 100 AS HUGEINT) AS roll_c, count(rev) OVER win AS roll_n
  FROM g
  WINDOW win AS (PARTITION BY category, channel
                 ORDER BY year, month, is_public_holiday, is_weekend, is_eofy_month
                 ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
)
SELECT year, month, month_name, season, is_public_holiday, is_weekend, is_eofy_month,
       category, channel, CAST(transactions AS BIGINT) AS transactions,
       CAST(rev AS DECIMAL(22,2)) AS revenue_aud,
       CAST(CASE WHEN rev_n > 0 THEN CAST(sign(rev_c) * ((2 * abs(rev_c) + rev_n) // (2 * rev_n)) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(20,2)) AS avg_basket_size,
       units_sold,
       CAST(CASE WHEN roll_n > 0 THEN CAST(sign(roll_c) * ((2 * abs(roll_c) + roll_n) // (2 * roll_n)) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(26,2)) AS rolling_3m_avg_revenue
FROM w
