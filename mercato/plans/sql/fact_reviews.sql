WITH c_sellers AS (SELECT * FROM (SELECT * FROM sellers QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY updated_at DESC NULLS LAST, _sdc_sequence DESC NULLS LAST, seller_zip_code_prefix DESC NULLS LAST, seller_city DESC NULLS LAST, seller_state DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, batch_name DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST) = 1) WHERE NOT coalesce(is_deleted, false)), c_shop_orders AS (SELECT * FROM (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, _sdc_sequence DESC NULLS LAST, customer_id DESC NULLS LAST, order_status DESC NULLS LAST, order_purchase_timestamp DESC NULLS LAST, order_approved_at DESC NULLS LAST, order_delivered_carrier_date DESC NULLS LAST, order_delivered_customer_date DESC NULLS LAST, order_estimated_delivery_date DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, batch_name DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST) = 1) WHERE NOT coalesce(is_deleted, false)),
c_order_reviews AS (SELECT * FROM (SELECT * FROM order_reviews QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY updated_at DESC NULLS LAST, _sdc_sequence DESC NULLS LAST, order_id DESC NULLS LAST, review_score DESC NULLS LAST, review_comment_title DESC NULLS LAST, review_comment_message DESC NULLS LAST, review_creation_date DESC NULLS LAST, review_answer_timestamp DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, batch_name DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST) = 1) WHERE NOT coalesce(is_deleted, false)),
pr AS (SELECT *, count(*) OVER (PARTITION BY order_id) AS reviews_on_order,
  row_number() OVER (PARTITION BY order_id ORDER BY review_answer_timestamp DESC NULLS LAST, review_id DESC NULLS LAST) AS rn
  FROM c_order_reviews)
SELECT pr.order_id, pr.review_id, pr.review_score,
  nullif(trim(pr.review_comment_title), '') IS NOT NULL AS has_title,
  nullif(trim(pr.review_comment_message), '') IS NOT NULL AS has_message,
  pr.review_creation_date, pr.review_answer_timestamp,
  (epoch_us(pr.review_answer_timestamp) - epoch_us(pr.review_creation_date)) / 3600e6 AS answer_hours,
  pr.reviews_on_order, lower(trim(o.order_status)) AS order_status, o.order_delivered_customer_date AS delivered_at,
  date_diff('day', CAST((o.order_delivered_customer_date) AT TIME ZONE 'UTC' AS DATE),
                   CAST((pr.review_creation_date) AT TIME ZONE 'UTC' AS DATE)) AS days_delivery_to_review
FROM pr JOIN c_shop_orders o ON o.order_id = pr.order_id WHERE pr.rn = 1
