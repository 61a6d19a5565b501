WITH c_shop_orders AS (SELECT * FROM (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, _sdc_sequence DESC NULLS LAST, customer_id DESC NULLS LAST, order_status DESC NULLS LAST, order_purchase_timestamp DESC NULLS LAST, order_approved_at DESC NULLS LAST, order_delivered_carrier_date DESC NULLS LAST, order_delivered_customer_date DESC NULLS LAST, order_estimated_delivery_date DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, batch_name DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST) = 1) WHERE NOT coalesce(is_deleted, false)),
c_order_items AS (SELECT * FROM (SELECT * FROM order_items QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY updated_at DESC NULLS LAST, _sdc_sequence DESC NULLS LAST, product_id DESC NULLS LAST, seller_id DESC NULLS LAST, shipping_limit_date DESC NULLS LAST, price DESC NULLS LAST, freight_value DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, batch_name DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST) = 1) WHERE NOT coalesce(is_deleted, false)),
c_buyers AS (SELECT * FROM (SELECT * FROM buyers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST, _sdc_sequence DESC NULLS LAST, customer_unique_id DESC NULLS LAST, customer_zip_code_prefix DESC NULLS LAST, customer_city DESC NULLS LAST, customer_state DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, batch_name DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST) = 1) WHERE NOT coalesce(is_deleted, false)),
c_products AS (SELECT * FROM (SELECT * FROM products QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC NULLS LAST, _sdc_sequence DESC NULLS LAST, product_category_name DESC NULLS LAST, product_name_lenght DESC NULLS LAST, product_description_lenght DESC NULLS LAST, product_photos_qty DESC NULLS LAST, product_weight_g DESC NULLS LAST, product_length_cm DESC NULLS LAST, product_height_cm DESC NULLS LAST, product_width_cm DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, batch_name DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST) = 1) WHERE NOT coalesce(is_deleted, false)),
o AS (SELECT *, count(*) OVER (PARTITION BY customer_unique_id) > 1 AS again FROM c_shop_orders JOIN c_buyers USING (customer_id)
  QUALIFY row_number() OVER (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id) = 1),
category AS (SELECT order_id, product_category_name AS category FROM c_order_items JOIN c_products USING (product_id) WHERE product_category_name IS NOT NULL GROUP BY order_id, product_category_name
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY count(*) DESC, product_category_name) = 1),
p AS (SELECT again, concat(upper(trim(customer_state)), '/', category) AS stratum,
  CASE WHEN order_delivered_customer_date > order_estimated_delivery_date THEN 'late' ELSE 'on_time' END AS outcome FROM o LEFT JOIN category USING (order_id)
  WHERE lower(trim(order_status)) = 'delivered' AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL),
s AS (SELECT stratum, count(*) AS w, avg(again::INT) FILTER (outcome = 'late') AS late, avg(again::INT) FILTER (outcome = 'on_time') AS on_time
  FROM p GROUP BY stratum HAVING count(DISTINCT outcome) = 2)
SELECT outcome, count(*) AS persons, avg(again::INT) AS repeat_rate, count(*) FILTER (stratum IN (SELECT stratum FROM s)) AS compared_persons,
  (SELECT sum(w * CASE WHEN p.outcome = 'late' THEN late ELSE on_time END) / sum(w) FROM s) AS adjusted_rate FROM p GROUP BY outcome
