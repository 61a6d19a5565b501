WITH c_sellers AS (SELECT * FROM (SELECT * FROM sellers QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY updated_at DESC NULLS LAST, _sdc_sequence DESC NULLS LAST, seller_zip_code_prefix DESC NULLS LAST, seller_city DESC NULLS LAST, seller_state DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, batch_name DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST) = 1) WHERE NOT coalesce(is_deleted, false)), c_shop_orders AS (SELECT * FROM (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, _sdc_sequence DESC NULLS LAST, customer_id DESC NULLS LAST, order_status DESC NULLS LAST, order_purchase_timestamp DESC NULLS LAST, order_approved_at DESC NULLS LAST, order_delivered_carrier_date DESC NULLS LAST, order_delivered_customer_date DESC NULLS LAST, order_estimated_delivery_date DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, batch_name DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST) = 1) WHERE NOT coalesce(is_deleted, false)),
c_order_items AS (SELECT * FROM (SELECT * FROM order_items QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY updated_at DESC NULLS LAST, _sdc_sequence DESC NULLS LAST, product_id DESC NULLS LAST, seller_id DESC NULLS LAST, shipping_limit_date DESC NULLS LAST, price DESC NULLS LAST, freight_value DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, batch_name DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST) = 1) WHERE NOT coalesce(is_deleted, false)),
c_order_reviews AS (SELECT * FROM (SELECT * FROM order_reviews QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY updated_at DESC NULLS LAST, _sdc_sequence DESC NULLS LAST, order_id DESC NULLS LAST, review_score DESC NULLS LAST, review_comment_title DESC NULLS LAST, review_comment_message DESC NULLS LAST, review_creation_date DESC NULLS LAST, review_answer_timestamp DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, batch_name DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST) = 1) WHERE NOT coalesce(is_deleted, false)),
rv AS (SELECT order_id, arg_max(review_score, (review_answer_timestamp, review_id)) AS review_score
  FROM c_order_reviews GROUP BY order_id),
lines AS (SELECT i.*, lower(trim(o.order_status)) AS order_status, o.order_delivered_customer_date, o.order_estimated_delivery_date
  FROM c_order_items i JOIN c_shop_orders o ON o.order_id = i.order_id),
so AS (SELECT seller_id, order_id, max(order_status) AS status, sum(price) AS revenue,
  max(date_diff('day', CAST(order_estimated_delivery_date AT TIME ZONE 'UTC' AS DATE),
                       CAST(order_delivered_customer_date AT TIME ZONE 'UTC' AS DATE))) AS vs_estimate
  FROM lines GROUP BY 1, 2),
ps AS (SELECT so.seller_id, count(*) AS orders, count(*) FILTER (WHERE status = 'canceled') AS canceled_orders,
  count(*) FILTER (WHERE status = 'delivered') AS delivered_orders,
  avg(CASE WHEN status = 'delivered' AND vs_estimate IS NOT NULL THEN CAST(vs_estimate <= 0 AS DOUBLE) END) AS on_time_rate,
  avg(CAST(rv.review_score AS DOUBLE)) AS avg_review,
  coalesce(sum(revenue) FILTER (WHERE status = 'delivered'), 0) AS revenue
  FROM so LEFT JOIN rv ON rv.order_id = so.order_id GROUP BY so.seller_id),
st AS (SELECT ps.*, upper(trim(s.seller_state)) AS seller_state FROM ps LEFT JOIN c_sellers s ON s.seller_id = ps.seller_id)
SELECT seller_id, seller_state, orders, canceled_orders, CAST(canceled_orders AS DOUBLE) / orders AS cancel_share,
  delivered_orders, on_time_rate, avg_review, revenue,
  row_number() OVER (PARTITION BY seller_state ORDER BY revenue DESC, seller_id) AS state_rank
FROM st
