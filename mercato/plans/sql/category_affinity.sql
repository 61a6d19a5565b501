WITH c_shop_orders AS (SELECT * FROM (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, _sdc_sequence DESC NULLS LAST, customer_id DESC NULLS LAST, order_status DESC NULLS LAST, order_purchase_timestamp DESC NULLS LAST, order_approved_at DESC NULLS LAST, order_delivered_carrier_date DESC NULLS LAST, order_delivered_customer_date DESC NULLS LAST, order_estimated_delivery_date DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, batch_name DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST) = 1) WHERE NOT coalesce(is_deleted, false)),
c_order_items AS (SELECT * FROM (SELECT * FROM order_items QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY updated_at DESC NULLS LAST, _sdc_sequence DESC NULLS LAST, product_id DESC NULLS LAST, seller_id DESC NULLS LAST, shipping_limit_date DESC NULLS LAST, price DESC NULLS LAST, freight_value DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, batch_name DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST) = 1) WHERE NOT coalesce(is_deleted, false)),
c_products AS (SELECT * FROM (SELECT * FROM products QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC NULLS LAST, _sdc_sequence DESC NULLS LAST, product_category_name DESC NULLS LAST, product_name_lenght DESC NULLS LAST, product_description_lenght DESC NULLS LAST, product_photos_qty DESC NULLS LAST, product_weight_g DESC NULLS LAST, product_length_cm DESC NULLS LAST, product_height_cm DESC NULLS LAST, product_width_cm DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, batch_name DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST) = 1) WHERE NOT coalesce(is_deleted, false)),
held AS (SELECT DISTINCT order_id, coalesce(t.product_category_name_english, p.product_category_name) AS category
  FROM c_order_items JOIN c_shop_orders USING (order_id) JOIN c_products p USING (product_id)
  LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name
  WHERE p.product_category_name IS NOT NULL),
alone AS (SELECT category, count(*) AS n FROM held GROUP BY category),
pairs AS (SELECT a.category, b.category AS other_category, count(*) AS orders_together
  FROM held a JOIN held b ON a.order_id = b.order_id AND a.category <> b.category GROUP BY ALL),
total AS (SELECT count(DISTINCT order_id) AS n FROM held)
SELECT p.category, p.other_category, p.orders_together, p.orders_together / total.n AS support,
  p.orders_together / x.n AS confidence, (p.orders_together / x.n) / (y.n / total.n) AS lift
FROM pairs p JOIN alone x ON x.category = p.category JOIN alone y ON y.category = p.other_category, total
