WITH c_shop_orders AS (SELECT * FROM (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, _sdc_sequence DESC NULLS LAST, customer_id DESC NULLS LAST, order_status DESC NULLS LAST, order_purchase_timestamp DESC NULLS LAST, order_approved_at DESC NULLS LAST, order_delivered_carrier_date DESC NULLS LAST, order_delivered_customer_date DESC NULLS LAST, order_estimated_delivery_date DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, batch_name DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST) = 1) WHERE NOT coalesce(is_deleted, false)),
c_order_items AS (SELECT * FROM (SELECT * FROM order_items QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY updated_at DESC NULLS LAST, _sdc_sequence DESC NULLS LAST, product_id DESC NULLS LAST, seller_id DESC NULLS LAST, shipping_limit_date DESC NULLS LAST, price DESC NULLS LAST, freight_value DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, batch_name DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST) = 1) WHERE NOT coalesce(is_deleted, false)),
c_order_payments AS (SELECT * FROM (SELECT * FROM order_payments QUALIFY row_number() OVER (PARTITION BY order_id, payment_sequential ORDER BY updated_at DESC NULLS LAST, _sdc_sequence DESC NULLS LAST, payment_type DESC NULLS LAST, payment_installments DESC NULLS LAST, payment_value DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, batch_name DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST) = 1) WHERE NOT coalesce(is_deleted, false)),
c_order_reviews AS (SELECT * FROM (SELECT * FROM order_reviews QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY updated_at DESC NULLS LAST, _sdc_sequence DESC NULLS LAST, order_id DESC NULLS LAST, review_score DESC NULLS LAST, review_comment_title DESC NULLS LAST, review_comment_message DESC NULLS LAST, review_creation_date DESC NULLS LAST, review_answer_timestamp DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, batch_name DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST) = 1) WHERE NOT coalesce(is_deleted, false)),
pay AS (SELECT order_id, count(*) AS payment_count, sum(payment_value) AS total_payment,
  string_agg(DISTINCT lower(trim(payment_type)), ', ' ORDER BY lower(trim(payment_type))) AS payment_types FROM c_order_payments GROUP BY 1),
rev AS (SELECT order_id, count(*) AS review_count, avg(review_score) AS avg_review_score FROM c_order_reviews GROUP BY 1),
l AS (SELECT i.*, o.order_purchase_timestamp, o.order_delivered_customer_date, o.order_estimated_delivery_date, i.price + i.freight_value AS line_total
  FROM c_order_items i JOIN c_shop_orders o ON o.order_id = i.order_id),
t AS (SELECT order_id, sum(line_total) AS order_total FROM l GROUP BY 1)
SELECT md5(l.order_id || '-' || CAST(l.order_item_id AS VARCHAR)) AS sales_key, l.order_id, l.order_item_id, l.line_total,
  pay.payment_count, pay.total_payment, pay.payment_types,
  CASE WHEN t.order_total > 0 THEN CAST(pay.total_payment AS DOUBLE) * CAST(l.line_total AS DOUBLE) / CAST(t.order_total AS DOUBLE) END AS allocated_payment,
  rev.review_count, rev.avg_review_score, CAST(strftime(l.order_purchase_timestamp AT TIME ZONE 'UTC', '%Y%m%d') AS INTEGER) AS purchase_date_key,
  l.order_delivered_customer_date > l.order_estimated_delivery_date AS is_late
FROM l LEFT JOIN t USING (order_id) LEFT JOIN pay USING (order_id) LEFT JOIN rev USING (order_id)
