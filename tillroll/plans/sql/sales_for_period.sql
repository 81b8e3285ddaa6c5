WITH g AS (
  SELECT d.year, d.month, d.month_name, d.financial_year, d.quarter, d.season,
         s.state, s.city, s.store_type, p.category, p.subcategory, p.brand,
         f.channel, f.payment_method,
         count(DISTINCT f.sale_id) AS transaction_count,
         CAST(sum(f.quantity) AS BIGINT) AS units_sold,
         sum(f.revenue_aud) AS rev, sum(f.cost_aud) AS cost, sum(f.gross_profit_aud) AS gp,
         sum(f.gst_aud) AS gst,
         CAST(sum(f.discount_pct) * 100 AS HUGEINT) AS disc_c, count(f.discount_pct) AS disc_n,
         CAST(sum(f.net_unit_price) * 100 AS HUGEINT) AS price_c, count(f.net_unit_price) AS price_n
  FROM wh_sale f
  JOIN wh_date d ON d.date_key = f.date_key
  JOIN wh_product p ON p.product_key = f.product_key
  JOIN wh_store s ON s.store_key = f.store_key
  WHERE d.full_date BETWEEN DATE '2023-11-15' AND DATE '2024-02-14'
  GROUP BY ALL
)
SELECT year, month, month_name, financial_year, quarter, season, state, city, store_type,
       category, subcategory, brand, channel, payment_method, transaction_count, units_sold,
       CAST(rev AS DECIMAL(22,2)) AS total_revenue_aud,
       CAST(cost AS DECIMAL(22,2)) AS total_cost_aud,
       CAST(gp AS DECIMAL(22,2)) AS total_gross_profit_aud,
       CAST(gst AS DECIMAL(20,2)) AS total_gst_aud,
       CAST(CASE WHEN disc_n > 0 THEN CAST(sign(disc_c) * ((2 * abs(disc_c) + disc_n) // (2 * disc_n)) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(15,2)) AS avg_discount_pct,
       CAST(CASE WHEN price_n > 0 THEN CAST(sign(price_c) * ((2 * abs(price_c) + price_n) // (2 * price_n)) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(20,2)) AS avg_selling_price,
       CAST(CASE WHEN rev <> 0 THEN CAST(sign(gp) * sign(rev) * ((2 * abs(CAST(gp * 100 AS HUGEINT) * 10000) + abs(CAST(rev * 100 AS HUGEINT))) // (2 * abs(CAST(rev * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(20,2)) AS gross_margin_pct
FROM g
