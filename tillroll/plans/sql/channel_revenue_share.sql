WITH r AS (
  SELECT d.year, d.month,
         coalesce(CASE lower(regexp_replace(f.channel, '[^A-Za-z]', '', 'g'))
                    WHEN 'instore' THEN 'In-Store' WHEN 'online' THEN 'Online'
                    WHEN 'clickcollect' THEN 'Click & Collect' WHEN 'phone' THEN 'Phone' END,
                  trim(f.channel)) AS channel,
         f.revenue_aud
  FROM wh_sale f JOIN wh_date d ON d.date_key = f.date_key
), m AS (
  SELECT year, month, channel, sum(revenue_aud) AS rev, count(*) AS sales FROM r GROUP BY ALL
), t AS (
  SELECT *, sum(rev) OVER (PARTITION BY year, month) AS total FROM m
)
SELECT year, month, channel, CAST(rev AS DECIMAL(22,2)) AS revenue_aud,
       CAST(sales AS BIGINT) AS sales,
       CAST(CASE WHEN total <> 0 THEN CAST(sign(rev) * sign(total) * ((2 * abs(CAST(rev * 100 AS HUGEINT) * 10000) + abs(CAST(total * 100 AS HUGEINT))) // (2 * abs(CAST(total * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(20,2)) AS revenue_share_pct
FROM t
