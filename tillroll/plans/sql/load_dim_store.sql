WITH lines AS (
  SELECT upper(rtrim(store_id)) AS nkey, store_name, city, state, postcode, store_type, open_date,
         floor_area_sqm, is_active, load_datetime
  FROM stage_store WHERE store_id IS NOT NULL GROUP BY ALL
), ok AS (
  SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY nkey, load_datetime) AS v FROM lines)
  WHERE v = 1
), typed AS (
  SELECT nkey, load_datetime, store_name, city, rtrim(state) AS state, postcode, store_type,
    CASE WHEN regexp_full_match(trim(open_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(try_strptime(trim(open_date), '%Y-%m-%d') AS DATE) END AS open_date,
    CASE WHEN regexp_full_match(trim(floor_area_sqm), '[+-]?[0-9]+') THEN TRY_CAST(trim(floor_area_sqm) AS INTEGER) END AS floor_area_sqm,
    coalesce(upper(rtrim(is_active)) = 'Y', false) AS is_active
  FROM ok
), per_key AS (
  SELECT nkey, min(load_datetime) AS first_ts,
         arg_min(struct_pack(city, state, postcode, store_type, open_date), load_datetime) AS ins,
         arg_max(struct_pack(store_name, is_active, floor_area_sqm), load_datetime) AS upd
  FROM typed GROUP BY nkey
), cur AS (
  SELECT w.*, k.upd FROM wh_store w LEFT JOIN per_key k ON k.nkey = upper(rtrim(w.store_id))
), new AS (
  SELECT k.* FROM per_key k WHERE NOT EXISTS (SELECT 1 FROM wh_store w WHERE upper(rtrim(w.store_id)) = k.nkey)
)
SELECT store_key, store_id,
       CASE WHEN upd IS NULL THEN store_name ELSE upd.store_name END AS store_name,
       city, state, postcode, store_type, open_date,
       CASE WHEN upd IS NULL THEN floor_area_sqm ELSE upd.floor_area_sqm END AS floor_area_sqm,
       CASE WHEN upd IS NULL THEN is_active ELSE upd.is_active END AS is_active
FROM cur
UNION ALL
SELECT CAST((SELECT max(store_key) FROM wh_store) + row_number() OVER (ORDER BY first_ts, nkey) AS BIGINT),
       nkey, upd.store_name, ins.city, ins.state, ins.postcode, ins.store_type, ins.open_date,
       upd.floor_area_sqm, upd.is_active
FROM new
