WITH j AS (
  SELECT s.supplier_id, count(DISTINCT p.product_id) AS product_count,
         CAST(sum(f.quantity) AS BIGINT) AS units, sum(f.cost_aud) AS cost,
         sum(f.gross_profit_aud) AS gp, sum(f.revenue_aud) AS rev
  FROM wh_supplier s
  LEFT JOIN wh_product p ON p.supplier_id = s.supplier_id
  LEFT JOIN wh_sale f ON f.product_key = p.product_key
  GROUP BY s.supplier_id
)
SELECT s.supplier_id, s.supplier_name, s.country, s.category, s.lead_time_days,
       s.reliability_score, s.payment_terms_days, s.is_preferred,
       CAST(j.product_count AS BIGINT) AS product_count, j.units AS total_units_ordered,
       CAST(j.cost AS DECIMAL(22,2)) AS total_cost_aud,
       CAST(CASE WHEN j.rev <> 0 THEN CAST(sign(j.gp) * sign(j.rev) * ((2 * abs(CAST(j.gp * 100 AS HUGEINT) * 10000) + abs(CAST(j.rev * 100 AS HUGEINT))) // (2 * abs(CAST(j.rev * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(20,2)) AS avg_margin_pct,
       CASE WHEN s.reliability_score >= 0.95 THEN 'Low Risk'
            WHEN s.reliability_score >= 0.85 THEN 'Medium Risk' ELSE 'High Risk' END AS risk_category,
       CASE WHEN s.lead_time_days <= 14 THEN 'Fast (<= 14 days)'
            WHEN s.lead_time_days <= 30 THEN 'Standard (15-30 days)'
            ELSE 'Long Lead (> 30 days)' END AS lead_time_band
FROM wh_supplier s JOIN j ON j.supplier_id = s.supplier_id
