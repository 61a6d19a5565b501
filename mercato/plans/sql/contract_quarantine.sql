WITH c_shop_orders AS (SELECT * FROM (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, _sdc_sequence DESC NULLS LAST, customer_id DESC NULLS LAST, order_status DESC NULLS LAST, order_purchase_timestamp DESC NULLS LAST, order_approved_at DESC NULLS LAST, order_delivered_carrier_date DESC NULLS LAST, order_delivered_customer_date DESC NULLS LAST, order_estimated_delivery_date DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, batch_name DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST) = 1) WHERE NOT is_deleted),
c_buyers AS (SELECT * FROM (SELECT * FROM buyers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST, _sdc_sequence DESC NULLS LAST, customer_unique_id DESC NULLS LAST, customer_zip_code_prefix DESC NULLS LAST, customer_city DESC NULLS LAST, customer_state DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, batch_name DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST) = 1) WHERE NOT is_deleted),
c_products AS (SELECT * FROM (SELECT * FROM products QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC NULLS LAST, _sdc_sequence DESC NULLS LAST, product_category_name DESC NULLS LAST, product_name_lenght DESC NULLS LAST, product_description_lenght DESC NULLS LAST, product_photos_qty DESC NULLS LAST, product_weight_g DESC NULLS LAST, product_length_cm DESC NULLS LAST, product_height_cm DESC NULLS LAST, product_width_cm DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, batch_name DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST) = 1) WHERE NOT is_deleted),
c_order_reviews AS (SELECT * FROM (SELECT * FROM order_reviews QUALIFY row_number() OVER (PARTITION BY review_id, order_id ORDER BY updated_at DESC NULLS LAST, _sdc_sequence DESC NULLS LAST, review_score DESC NULLS LAST, review_comment_title DESC NULLS LAST, review_comment_message DESC NULLS LAST, review_creation_date DESC NULLS LAST, review_answer_timestamp DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, batch_name DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST) = 1) WHERE NOT is_deleted),
reasons AS (
  SELECT 'shop_orders' AS table_name, order_id AS row_key, 'status_unknown' AS reason FROM c_shop_orders
  WHERE lower(trim(order_status)) NOT IN ('approved', 'canceled', 'created', 'delivered', 'invoiced', 'processing', 'shipped', 'unavailable')
  UNION ALL SELECT 'shop_orders', order_id, 'customer_unknown' FROM c_shop_orders WHERE customer_id NOT IN (SELECT customer_id FROM c_buyers)
  UNION ALL SELECT 'buyers', customer_id, 'city_missing' FROM c_buyers WHERE customer_city IS NULL
  UNION ALL SELECT 'buyers', customer_id, 'state_missing' FROM c_buyers WHERE customer_state IS NULL
  UNION ALL SELECT 'products', product_id, 'size_out_of_range' FROM c_products
  WHERE least(product_name_lenght, product_photos_qty, product_description_lenght, product_weight_g, product_length_cm, product_height_cm, product_width_cm) < 0
    OR greatest(product_name_lenght, product_photos_qty) > 100 OR product_description_lenght > 5000 OR product_weight_g > 50000
    OR greatest(product_length_cm, product_height_cm, product_width_cm) > 200
  UNION ALL SELECT 'order_reviews', review_id || '-' || order_id, 'score_missing' FROM c_order_reviews WHERE review_score IS NULL
  UNION ALL SELECT 'order_reviews', review_id || '-' || order_id, 'score_out_of_range' FROM c_order_reviews WHERE review_score NOT BETWEEN 1 AND 5)
SELECT table_name, row_key, string_agg(reason, ', ' ORDER BY reason) AS reasons FROM reasons GROUP BY ALL
