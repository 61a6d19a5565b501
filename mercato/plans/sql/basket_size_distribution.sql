WITH c_sellers AS (SELECT * FROM (SELECT * FROM sellers QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY updated_at DESC NULLS LAST, _sdc_sequence DESC NULLS LAST, seller_zip_code_prefix DESC NULLS LAST, seller_city DESC NULLS LAST, seller_state DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, batch_name DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST) = 1) WHERE NOT coalesce(is_deleted, false)), c_shop_orders AS (SELECT * FROM (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, _sdc_sequence DESC NULLS LAST, customer_id DESC NULLS LAST, order_status DESC NULLS LAST, order_purchase_timestamp DESC NULLS LAST, order_approved_at DESC NULLS LAST, order_delivered_carrier_date DESC NULLS LAST, order_delivered_customer_date DESC NULLS LAST, order_estimated_delivery_date DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, batch_name DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST) = 1) WHERE NOT coalesce(is_deleted, false)),
c_order_items AS (SELECT * FROM (SELECT * FROM order_items QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY updated_at DESC NULLS LAST, _sdc_sequence DESC NULLS LAST, product_id DESC NULLS LAST, seller_id DESC NULLS LAST, shipping_limit_date DESC NULLS LAST, price DESC NULLS LAST, freight_value DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, batch_name DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST) = 1) WHERE NOT coalesce(is_deleted, false)),
c_order_reviews AS (SELECT * FROM (SELECT * FROM order_reviews QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY updated_at DESC NULLS LAST, _sdc_sequence DESC NULLS LAST, order_id DESC NULLS LAST, review_score DESC NULLS LAST, review_comment_title DESC NULLS LAST, review_comment_message DESC NULLS LAST, review_creation_date DESC NULLS LAST, review_answer_timestamp DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, batch_name DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST) = 1) WHERE NOT coalesce(is_deleted, false)),
per_order AS (SELECT i.order_id, count(*) AS lines, count(DISTINCT i.product_id) AS products,
  count(DISTINCT i.seller_id) AS sellers
  FROM c_order_items i JOIN c_shop_orders o ON o.order_id = i.order_id GROUP BY i.order_id),
long AS (SELECT 'lines' AS measure, lines AS size FROM per_order
  UNION ALL SELECT 'products', products FROM per_order
  UNION ALL SELECT 'sellers', sellers FROM per_order),
counts AS (SELECT measure, CAST(size AS BIGINT) AS size, count(*) AS orders FROM long GROUP BY 1, 2)
SELECT measure, size, orders, CAST(orders AS DOUBLE) / sum(orders) OVER (PARTITION BY measure) AS share,
  CAST(sum(CASE WHEN size >= 2 THEN orders ELSE 0 END) OVER (PARTITION BY measure) AS DOUBLE)
    / sum(orders) OVER (PARTITION BY measure) AS multi_share
FROM counts
