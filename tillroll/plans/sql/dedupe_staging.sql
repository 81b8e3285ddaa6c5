WITH k AS (
  SELECT *, rtrim(sale_id) AS sid FROM stage_sale WHERE sale_id IS NOT NULL AND rtrim(sale_id) <> ''
), ranked AS (
  SELECT *, count(*) OVER (PARTITION BY sid) AS lines,
         row_number() OVER (PARTITION BY sid ORDER BY load_datetime DESC,
           sale_id ASC NULLS FIRST, date_id ASC NULLS FIRST, product_id ASC NULLS FIRST,
           store_id ASC NULLS FIRST, channel ASC NULLS FIRST, quantity ASC NULLS FIRST,
           unit_price_aud ASC NULLS FIRST, discount_pct ASC NULLS FIRST,
           net_unit_price ASC NULLS FIRST, revenue_aud ASC NULLS FIRST, cost_aud ASC NULLS FIRST,
           gross_profit_aud ASC NULLS FIRST, gst_aud ASC NULLS FIRST,
           payment_method ASC NULLS FIRST) AS rn
  FROM k
)
SELECT sale_id, date_id, product_id, store_id, channel, quantity, unit_price_aud, discount_pct,
       net_unit_price, revenue_aud, cost_aud, gross_profit_aud, gst_aud, payment_method,
       load_datetime, CAST(lines AS BIGINT) AS lines
FROM ranked WHERE rn = 1
