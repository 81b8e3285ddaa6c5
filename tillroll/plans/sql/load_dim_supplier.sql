WITH lines AS (
  SELECT upper(rtrim(supplier_id)) AS nkey, supplier_name, country, category, lead_time_days,
         reliability_score, contract_start, payment_terms_days, is_preferred, load_datetime
  FROM stage_supplier WHERE supplier_id IS NOT NULL GROUP BY ALL
), ok AS (
  SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY nkey, load_datetime) AS v FROM lines)
  WHERE v = 1
), typed AS (
  SELECT nkey, load_datetime, supplier_name, country, category,
    CASE WHEN regexp_full_match(trim(lead_time_days), '[+-]?[0-9]+') THEN TRY_CAST(trim(lead_time_days) AS INTEGER) END AS lead_time_days,
    CASE WHEN regexp_full_match(trim(reliability_score), '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(round(TRY_CAST(trim(reliability_score) AS DECIMAL(38,10)), 2) AS DECIMAL(4,2)) END AS reliability_score,
    CASE WHEN regexp_full_match(trim(contract_start), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(try_strptime(trim(contract_start), '%Y-%m-%d') AS DATE) END AS contract_start,
    CASE WHEN regexp_full_match(trim(payment_terms_days), '[+-]?[0-9]+') THEN TRY_CAST(trim(payment_terms_days) AS INTEGER) END AS payment_terms_days,
    coalesce(upper(rtrim(is_preferred)) = 'Y', false) AS is_preferred
  FROM ok
), per_key AS (
  SELECT nkey, min(load_datetime) AS first_ts,
         arg_min(struct_pack(country, category, lead_time_days, contract_start, payment_terms_days), load_datetime) AS ins,
         arg_max(struct_pack(supplier_name, reliability_score, is_preferred), load_datetime) AS upd
  FROM typed GROUP BY nkey
), cur AS (
  SELECT w.*, k.upd FROM wh_supplier w LEFT JOIN per_key k ON k.nkey = upper(rtrim(w.supplier_id))
), new AS (
  SELECT k.* FROM per_key k WHERE NOT EXISTS (SELECT 1 FROM wh_supplier w WHERE upper(rtrim(w.supplier_id)) = k.nkey)
)
SELECT supplier_key, supplier_id,
       CASE WHEN upd IS NULL THEN supplier_name ELSE upd.supplier_name END AS supplier_name,
       country, category, lead_time_days,
       CASE WHEN upd IS NULL THEN reliability_score ELSE upd.reliability_score END AS reliability_score,
       contract_start, payment_terms_days,
       CASE WHEN upd IS NULL THEN is_preferred ELSE upd.is_preferred END AS is_preferred
FROM cur
UNION ALL
SELECT CAST((SELECT max(supplier_key) FROM wh_supplier) + row_number() OVER (ORDER BY first_ts, nkey) AS BIGINT),
       nkey, upd.supplier_name, ins.country, ins.category, ins.lead_time_days, upd.reliability_score,
       ins.contract_start, ins.payment_terms_days, upd.is_preferred
FROM new
