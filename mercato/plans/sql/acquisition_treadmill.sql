WITH c_shop_orders AS (SELECT * FROM (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, _sdc_sequence DESC NULLS LAST, customer_id DESC NULLS LAST, order_status DESC NULLS LAST, order_purchase_timestamp DESC NULLS LAST, order_approved_at DESC NULLS LAST, order_delivered_carrier_date DESC NULLS LAST, order_delivered_customer_date DESC NULLS LAST, order_estimated_delivery_date DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, batch_name DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST) = 1) WHERE NOT coalesce(is_deleted, false)),
c_order_items AS (SELECT * FROM (SELECT * FROM order_items QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY updated_at DESC NULLS LAST, _sdc_sequence DESC NULLS LAST, product_id DESC NULLS LAST, seller_id DESC NULLS LAST, shipping_limit_date DESC NULLS LAST, price DESC NULLS LAST, freight_value DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, batch_name DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST) = 1) WHERE NOT coalesce(is_deleted, false)),
c_buyers AS (SELECT * FROM (SELECT * FROM buyers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST, _sdc_sequence DESC NULLS LAST, customer_unique_id DESC NULLS LAST, customer_zip_code_prefix DESC NULLS LAST, customer_city DESC NULLS LAST, customer_state DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, batch_name DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST) = 1) WHERE NOT coalesce(is_deleted, false)),
c_order_reviews AS (SELECT * FROM (SELECT * FROM order_reviews QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY updated_at DESC NULLS LAST, _sdc_sequence DESC NULLS LAST, order_id DESC NULLS LAST, review_score DESC NULLS LAST, review_comment_title DESC NULLS LAST, review_comment_message DESC NULLS LAST, review_creation_date DESC NULLS LAST, review_answer_timestamp DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, batch_name DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST) = 1) WHERE NOT coalesce(is_deleted, false)),
rv AS (SELECT order_id, arg_max(review_score, (review_answer_timestamp, review_id)) AS review_score
  FROM c_order_reviews GROUP BY order_id),
fr AS (
  SELECT o.order_id, lower(trim(o.order_status)) AS order_status, o.customer_id, b.customer_unique_id,
         upper(trim(b.customer_state)) AS customer_state, o.order_purchase_timestamp AS purchase,
         o.order_delivered_customer_date AS delivered, o.order_estimated_delivery_date AS estimated,
         CAST(date_trunc('month', (o.order_purchase_timestamp) AT TIME ZONE 'UTC') AS DATE) AS order_month,
         coalesce((SELECT sum(i.price) FROM c_order_items i WHERE i.order_id = o.order_id), 0) AS gmv,
         (SELECT count(*) FROM c_order_items i WHERE i.order_id = o.order_id) AS n_items,
         rv.review_score,
         date_diff('day', CAST((o.order_purchase_timestamp) AT TIME ZONE 'UTC' AS DATE), CAST((o.order_delivered_customer_date) AT TIME ZONE 'UTC' AS DATE)) AS delivery_days,
         date_diff('day', CAST((o.order_estimated_delivery_date) AT TIME ZONE 'UTC' AS DATE), CAST((o.order_delivered_customer_date) AT TIME ZONE 'UTC' AS DATE)) AS days_vs_estimate
  FROM c_shop_orders o JOIN c_buyers b ON b.customer_id = o.customer_id
  LEFT JOIN rv ON rv.order_id = o.order_id
  WHERE o.order_purchase_timestamp IS NOT NULL),
seq AS (SELECT *, row_number() OVER (PARTITION BY customer_unique_id ORDER BY purchase, order_id) AS order_seq,
        count(*) OVER (PARTITION BY customer_unique_id) AS person_orders,
        min(order_month) OVER (PARTITION BY customer_unique_id) AS cohort_month FROM fr)
SELECT order_month, count(DISTINCT customer_unique_id) FILTER (WHERE cohort_month = order_month) AS new_customers,
  count(DISTINCT customer_unique_id) FILTER (WHERE cohort_month <> order_month) AS returning_customers FROM seq GROUP BY 1
