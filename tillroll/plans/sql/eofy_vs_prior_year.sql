WITH fy AS (
  SELECT d.financial_year, sum(f.revenue_aud) AS rev,
         CAST(substr(d.financial_year, 3, 4) AS INTEGER) AS start_year
  FROM wh_sale f JOIN wh_date d ON d.date_key = f.date_key
  WHERE d.is_eofy_month
  GROUP BY d.financial_year
), j AS (
  SELECT c.financial_year, c.rev, p.rev AS prior
  FROM fy c LEFT JOIN fy p ON p.start_year = c.start_year - 1
)
SELECT financial_year, CAST(rev AS DECIMAL(22,2)) AS eofy_revenue,
       CAST(prior AS DECIMAL(22,2)) AS prior_eofy_revenue,
       CAST(rev - prior AS DECIMAL(23,2)) AS variance,
       CAST(CASE WHEN prior <> 0 THEN CAST(sign(rev - prior) * sign(prior) * ((2 * abs(CAST((rev - prior) * 100 AS HUGEINT) * 10000) + abs(CAST(prior * 100 AS HUGEINT))) // (2 * abs(CAST(prior * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(30,2)) AS growth_pct
FROM j
