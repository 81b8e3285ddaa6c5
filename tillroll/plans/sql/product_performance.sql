WITH ps AS (
  SELECT product_key, count(DISTINCT sale_id) AS tx, CAST(sum(quantity) AS BIGINT) AS units,
         sum(revenue_aud) AS rev, sum(gross_profit_aud) AS gp,
         CAST(sum(discount_pct) * 100 AS HUGEINT) AS disc_c, count(discount_pct) AS disc_n,
         min(net_unit_price) AS min_p, max(net_unit_price) AS max_p
  FROM wh_sale GROUP BY product_key
), j AS (
  SELECT p.*, s.supplier_name, s.country AS supplier_country, s.lead_time_days,
         s.reliability_score, ps.tx, ps.units, ps.rev, ps.gp, ps.disc_c, ps.disc_n, ps.min_p,
         ps.max_p,
         CAST((p.unit_price_aud - p.unit_cost_aud) * 100 AS HUGEINT) * 10000 AS m_n,
         CAST(p.unit_price_aud * 100 AS HUGEINT) AS m_d
  FROM wh_product p
  LEFT JOIN ps ON ps.product_key = p.product_key
  LEFT JOIN wh_supplier s ON s.supplier_id = p.supplier_id
), m AS (
  SELECT *, CASE WHEN m_d <> 0 THEN sign(m_n) * sign(m_d) * ((2 * abs(m_n) + abs(m_d)) // (2 * abs(m_d))) END AS m_q
  FROM j
)
SELECT product_id, product_name, category, subcategory, brand, unit_cost_aud, unit_price_aud,
       CASE WHEN abs(m_q) <= 99999 THEN CAST(CAST(m_q AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) END AS catalogue_margin_pct,
       country_of_origin, supplier_name, supplier_country, lead_time_days, reliability_score,
       CAST(coalesce(tx, 0) AS BIGINT) AS total_transactions, units AS total_units_sold,
       CAST(rev AS DECIMAL(22,2)) AS total_revenue_aud, CAST(gp AS DECIMAL(22,2)) AS total_gross_profit_aud,
       CAST(CASE WHEN rev <> 0 THEN CAST(sign(gp) * sign(rev) * ((2 * abs(CAST(gp * 100 AS HUGEINT) * 10000) + abs(CAST(rev * 100 AS HUGEINT))) // (2 * abs(CAST(rev * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(20,2)) AS actual_margin_pct,
       CAST(CASE WHEN disc_n > 0 THEN CAST(sign(disc_c) * ((2 * abs(disc_c) + disc_n) // (2 * disc_n)) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(15,2)) AS avg_discount_pct,
       min_p AS min_selling_price, max_p AS max_selling_price,
       CAST(dense_rank() OVER (ORDER BY rev DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM m
