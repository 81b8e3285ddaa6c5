WITH m AS (
  SELECT d.year, d.month, d.month_name, p.category, s.state,
         sum(f.revenue_aud) AS current_revenue, sum(f.gross_profit_aud) AS current_gp,
         count(DISTINCT f.sale_id) AS current_transactions
  FROM wh_sale f
  JOIN wh_date d ON d.date_key = f.date_key
  JOIN wh_product p ON p.product_key = f.product_key
  JOIN wh_store s ON s.store_key = f.store_key
  GROUP BY ALL
), j AS (
  SELECT c.*, p.current_revenue AS prior_year_revenue
  FROM m c LEFT JOIN m p
    ON p.year = c.year - 1 AND p.month = c.month AND p.category = c.category AND p.state = c.state
)
SELECT year, month, month_name, category, state,
       CAST(current_revenue AS DECIMAL(22,2)) AS current_revenue,
       CAST(prior_year_revenue AS DECIMAL(22,2)) AS prior_year_revenue,
       CAST(current_revenue - prior_year_revenue AS DECIMAL(23,2)) AS revenue_variance,
       CAST(CASE WHEN prior_year_revenue <> 0 THEN CAST(
         sign(current_revenue - prior_year_revenue) * sign(prior_year_revenue)
         * ((2 * abs(CAST((current_revenue - prior_year_revenue) * 100 AS HUGEINT) * 10000)
             + abs(CAST(prior_year_revenue * 100 AS HUGEINT)))
            // (2 * abs(CAST(prior_year_revenue * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END
         AS DECIMAL(30,2)) AS revenue_growth_pct,
       CAST(current_gp AS DECIMAL(22,2)) AS current_gp,
       CAST(current_transactions AS BIGINT) AS current_transactions
FROM j
