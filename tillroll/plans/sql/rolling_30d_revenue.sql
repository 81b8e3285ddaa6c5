WITH daily AS (
  SELECT try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d')::DATE AS day, sum(revenue_aud) AS rev
  FROM wh_sale GROUP BY date_key
)
SELECT d.full_date, d.date_key,
       CAST(coalesce((SELECT sum(rev) FROM daily WHERE day = d.full_date), 0) AS DECIMAL(22,2)) AS daily_revenue,
       CAST(coalesce((SELECT sum(rev) FROM daily
                      WHERE day BETWEEN d.full_date - INTERVAL 29 DAY AND d.full_date), 0) AS DECIMAL(22,2)) AS rolling_30d_revenue
FROM wh_date d
