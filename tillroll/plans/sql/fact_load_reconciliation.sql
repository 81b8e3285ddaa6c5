WITH lines AS (
  SELECT sale_id, date_id, product_id, store_id, channel, quantity, unit_price_aud, discount_pct,
         net_unit_price, revenue_aud, cost_aud, gross_profit_aud, gst_aud, payment_method,
         load_datetime, count(*) AS line_count
  FROM stage_sale GROUP BY ALL
), parsed AS (
  SELECT l.*, upper(rtrim(sale_id)) AS nsid,
    CASE WHEN regexp_full_match(trim(date_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(date_id) AS INTEGER) END AS dk,
    CASE WHEN regexp_full_match(trim(quantity), '[+-]?[0-9]+') THEN TRY_CAST(trim(quantity) AS INTEGER) END AS qty,
    CASE WHEN regexp_full_match(trim(unit_price_aud), '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(round(TRY_CAST(trim(unit_price_aud) AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) END AS m_unit_price_aud,
    CASE WHEN regexp_full_match(trim(discount_pct), '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(round(TRY_CAST(trim(discount_pct) AS DECIMAL(38,10)), 2) AS DECIMAL(5,2)) END AS m_discount_pct,
    CASE WHEN regexp_full_match(trim(net_unit_price), '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(round(TRY_CAST(trim(net_unit_price) AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) END AS m_net_unit_price,
    CASE WHEN regexp_full_match(trim(revenue_aud), '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(round(TRY_CAST(trim(revenue_aud) AS DECIMAL(38,10)), 2) AS DECIMAL(12,2)) END AS m_revenue_aud,
    CASE WHEN regexp_full_match(trim(cost_aud), '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(round(TRY_CAST(trim(cost_aud) AS DECIMAL(38,10)), 2) AS DECIMAL(12,2)) END AS m_cost_aud,
    CASE WHEN regexp_full_match(trim(gross_profit_aud), '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(round(TRY_CAST(trim(gross_profit_aud) AS DECIMAL(38,10)), 2) AS DECIMAL(12,2)) END AS m_gross_profit_aud,
    CASE WHEN regexp_full_match(trim(gst_aud), '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(round(TRY_CAST(trim(gst_aud) AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) END AS m_gst_aud
  FROM lines l
), resolved AS (
  SELECT x.*,
    EXISTS (SELECT 1 FROM wh_date d WHERE d.date_key = x.dk) AS date_ok,
    (SELECT max(p.product_key) FROM wh_product p WHERE upper(rtrim(p.product_id)) = upper(rtrim(x.product_id))) AS product_key,
    (SELECT max(s.store_key) FROM wh_store s WHERE upper(rtrim(s.store_id)) = upper(rtrim(x.store_id))) AS store_key,
    EXISTS (SELECT 1 FROM wh_sale f WHERE upper(rtrim(f.sale_id)) = x.nsid) AS in_fact,
    (sale_id IS NULL OR sale_id = '') AS missing
  FROM parsed x
), flagged AS (
  SELECT r.*,
    CASE WHEN missing THEN NULL ELSE count(*) OVER (PARTITION BY nsid, load_datetime) END AS variants,
    (m_unit_price_aud IS NOT NULL AND m_discount_pct IS NOT NULL AND m_net_unit_price IS NOT NULL
     AND m_revenue_aud IS NOT NULL AND m_cost_aud IS NOT NULL AND m_gross_profit_aud IS NOT NULL
     AND m_gst_aud IS NOT NULL) AS money_ok,
    (NOT missing AND dk IS NOT NULL AND date_ok AND product_key IS NOT NULL AND store_key IS NOT NULL) AS pre_ok
  FROM resolved r
), loadable AS (
  SELECT f.*, (pre_ok AND NOT in_fact AND qty IS NOT NULL AND money_ok AND variants = 1) AS can_load
  FROM flagged f
), firsts AS (
  SELECT l.*, min(CASE WHEN can_load THEN load_datetime END) OVER (PARTITION BY nsid) AS first_load
  FROM loadable l
), classified AS (
  SELECT *, CASE
      WHEN missing THEN 'missing_sale_id'
      WHEN dk IS NULL THEN 'bad_date'
      WHEN NOT date_ok THEN 'unknown_date'
      WHEN product_key IS NULL THEN 'unknown_product'
      WHEN store_key IS NULL THEN 'unknown_store'
      WHEN in_fact OR first_load < load_datetime THEN 'already_loaded'
      WHEN qty IS NULL THEN 'bad_quantity'
      WHEN NOT money_ok THEN 'bad_amount'
      WHEN variants > 1 THEN 'duplicate_in_delivery'
    END AS reason
  FROM firsts
)
SELECT load_datetime, CAST(sum(line_count) AS BIGINT) AS staged_lines,
       CAST(count(*) AS BIGINT) AS distinct_lines,
       CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS loaded,
       CAST(count(*) FILTER (WHERE reason IN ('unknown_date', 'unknown_product', 'unknown_store', 'already_loaded')) AS BIGINT) AS skipped,
       CAST(count(*) FILTER (WHERE reason IS NOT NULL AND reason NOT IN ('unknown_date', 'unknown_product', 'unknown_store', 'already_loaded')) AS BIGINT) AS rejected
FROM classified GROUP BY load_datetime
