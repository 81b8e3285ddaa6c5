WITH lines AS (
  SELECT DISTINCT * EXCLUDE (load_datetime) FROM stage_return
), used AS (
  SELECT upper(rtrim(sale_id, ' ')) AS sale_id, sum(refund) AS refund
  FROM (SELECT sale_id, CASE WHEN regexp_full_match(trim(refund_aud, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
                             THEN TRY_CAST(trim(refund_aud, ' ') AS DECIMAL(12,2)) END AS refund FROM lines)
  WHERE trim(sale_id, ' ') <> '' AND refund > 0
  GROUP BY 1
), sold AS (
  SELECT upper(rtrim(sale_id, ' ')) AS sale_id, coalesce(sum(revenue_aud) FILTER (revenue_aud >= 0), 0) AS sold,
         coalesce(sum(revenue_aud) FILTER (revenue_aud < 0), 0) AS negative
  FROM wh_sale GROUP BY 1
)
SELECT coalesce(s.sale_id, u.sale_id) AS sale_id, CAST(coalesce(s.sold, 0) AS DECIMAL(22,2)) AS sold_aud,
       CAST(coalesce(s.negative, 0) AS DECIMAL(22,2)) AS negative_aud, CAST(coalesce(u.refund, 0) AS DECIMAL(22,2)) AS refund_aud,
       CASE WHEN s.sale_id IS NULL THEN 'unknown_sale'
            WHEN s.negative < 0 AND u.refund IS NULL THEN 'error'
            WHEN s.negative + u.refund = 0 THEN 'booked_return'
            WHEN s.negative < 0 THEN 'mismatch'
            WHEN u.refund > s.sold THEN 'over_refunded'
            ELSE 'returned' END AS status
FROM sold s FULL JOIN used u ON s.sale_id = u.sale_id
WHERE u.refund IS NOT NULL OR s.negative < 0
