SELECT sale_id,
  CASE WHEN regexp_full_match(trim(date_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(date_id) AS INTEGER) END AS date_key,
  product_id, store_id, channel,
  CASE WHEN regexp_full_match(trim(quantity), '[+-]?[0-9]+') THEN TRY_CAST(trim(quantity) AS INTEGER) END AS quantity,
  CASE WHEN regexp_full_match(trim(unit_price_aud), '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(round(TRY_CAST(trim(unit_price_aud) AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) END AS unit_price_aud,
  CASE WHEN regexp_full_match(trim(discount_pct), '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(round(TRY_CAST(trim(discount_pct) AS DECIMAL(38,10)), 2) AS DECIMAL(5,2)) END AS discount_pct,
  CASE WHEN regexp_full_match(trim(net_unit_price), '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(round(TRY_CAST(trim(net_unit_price) AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) END AS net_unit_price,
  CASE WHEN regexp_full_match(trim(revenue_aud), '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(round(TRY_CAST(trim(revenue_aud) AS DECIMAL(38,10)), 2) AS DECIMAL(12,2)) END AS revenue_aud,
  CASE WHEN regexp_full_match(trim(cost_aud), '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(round(TRY_CAST(trim(cost_aud) AS DECIMAL(38,10)), 2) AS DECIMAL(12,2)) END AS cost_aud,
  CASE WHEN regexp_full_match(trim(gross_profit_aud), '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(round(TRY_CAST(trim(gross_profit_aud) AS DECIMAL(38,10)), 2) AS DECIMAL(12,2)) END AS gross_profit_aud,
  CASE WHEN regexp_full_match(trim(gst_aud), '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(round(TRY_CAST(trim(gst_aud) AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) END AS gst_aud,
  payment_method, load_datetime
FROM stage_sale
