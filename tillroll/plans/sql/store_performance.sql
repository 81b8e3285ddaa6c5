WITH fs AS (
  SELECT f.store_key, d.financial_year, count(DISTINCT f.sale_id) AS tx,
         CAST(sum(f.quantity) AS BIGINT) AS units, sum(f.revenue_aud) AS rev,
         sum(f.gross_profit_aud) AS gp,
         CAST(sum(f.revenue_aud) * 100 AS HUGEINT) AS rev_c, count(f.revenue_aud) AS rev_n
  FROM wh_sale f LEFT JOIN wh_date d ON d.date_key = f.date_key
  GROUP BY ALL
)
SELECT s.store_id, s.store_name, s.city, s.state, s.store_type, s.floor_area_sqm, s.open_date,
       fs.financial_year, CAST(coalesce(fs.tx, 0) AS BIGINT) AS total_transactions,
       fs.units AS total_units_sold, CAST(fs.rev AS DECIMAL(22,2)) AS total_revenue_aud,
       CAST(fs.gp AS DECIMAL(22,2)) AS total_gross_profit_aud,
       CAST(CASE WHEN s.floor_area_sqm <> 0 THEN CAST(sign(fs.rev_c) * sign(s.floor_area_sqm) * ((2 * abs(fs.rev_c) + abs(s.floor_area_sqm)) // (2 * abs(s.floor_area_sqm))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(30,2)) AS revenue_per_sqm,
       CAST(CASE WHEN fs.rev_n > 0 THEN CAST(sign(fs.rev_c) * ((2 * abs(fs.rev_c) + fs.rev_n) // (2 * fs.rev_n)) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(20,2)) AS avg_transaction_value,
       CAST(CASE WHEN fs.rev <> 0 THEN CAST(sign(fs.gp) * sign(fs.rev) * ((2 * abs(CAST(fs.gp * 100 AS HUGEINT) * 10000) + abs(CAST(fs.rev * 100 AS HUGEINT))) // (2 * abs(CAST(fs.rev * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(20,2)) AS gross_margin_pct
FROM wh_store s LEFT JOIN fs ON fs.store_key = s.store_key
