WITH c_products AS (SELECT * FROM (SELECT * FROM products QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC NULLS LAST, _sdc_sequence DESC NULLS LAST, product_category_name DESC NULLS LAST, product_name_lenght DESC NULLS LAST, product_description_lenght DESC NULLS LAST, product_photos_qty DESC NULLS LAST, product_weight_g DESC NULLS LAST, product_length_cm DESC NULLS LAST, product_height_cm DESC NULLS LAST, product_width_cm DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, batch_name DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST) = 1) WHERE NOT coalesce(is_deleted, false)), c_shop_orders AS (SELECT * FROM (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, _sdc_sequence DESC NULLS LAST, customer_id DESC NULLS LAST, order_status DESC NULLS LAST, order_purchase_timestamp DESC NULLS LAST, order_approved_at DESC NULLS LAST, order_delivered_carrier_date DESC NULLS LAST, order_delivered_customer_date DESC NULLS LAST, order_estimated_delivery_date DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, batch_name DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST) = 1) WHERE NOT coalesce(is_deleted, false)),
c_order_items AS (SELECT * FROM (SELECT * FROM order_items QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY updated_at DESC NULLS LAST, _sdc_sequence DESC NULLS LAST, product_id DESC NULLS LAST, seller_id DESC NULLS LAST, shipping_limit_date DESC NULLS LAST, price DESC NULLS LAST, freight_value DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, batch_name DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST) = 1) WHERE NOT coalesce(is_deleted, false)),
lines AS (SELECT i.price, o.order_purchase_timestamp, i.product_id FROM c_order_items i JOIN c_shop_orders o ON o.order_id = i.order_id),
pc AS (SELECT p.product_id, coalesce(t.product_category_name_english, p.product_category_name) AS category
  FROM c_products p LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name),
m AS (SELECT coalesce(pc.category, 'unknown') AS category,
  CAST(date_trunc('month', (l.order_purchase_timestamp) AT TIME ZONE 'UTC') AS DATE) AS order_month,
  coalesce(sum(l.price), 0) AS gmv
  FROM lines l LEFT JOIN pc ON pc.product_id = l.product_id WHERE l.order_purchase_timestamp IS NOT NULL GROUP BY 1, 2)
SELECT category, order_month, gmv, CAST(gmv AS DOUBLE) / sum(gmv) OVER (PARTITION BY order_month) AS month_share,
  avg(CAST(gmv AS DOUBLE)) OVER (PARTITION BY category, year(order_month)) AS year_mean_gmv,
  CAST(gmv AS DOUBLE) / nullif(avg(CAST(gmv AS DOUBLE)) OVER (PARTITION BY category, year(order_month)), 0) AS seasonal_index
FROM m
