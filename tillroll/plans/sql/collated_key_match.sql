SELECT s.product_id, s.store_id,
       (SELECT max(p.product_key) FROM wh_product p WHERE upper(rtrim(p.product_id)) = upper(rtrim(s.product_id))) AS product_key,
       (SELECT max(t.store_key) FROM wh_store t WHERE upper(rtrim(t.store_id)) = upper(rtrim(s.store_id))) AS store_key,
       CAST(count(*) AS BIGINT) AS lines
FROM stage_sale s GROUP BY s.product_id, s.store_id
