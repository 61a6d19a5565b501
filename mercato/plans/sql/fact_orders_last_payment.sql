WITH o AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_purchase_timestamp DESC NULLS LAST, updated_at DESC NULLS LAST, _sdc_sequence DESC NULLS LAST, customer_id DESC NULLS LAST, order_status DESC NULLS LAST, order_approved_at DESC NULLS LAST, order_delivered_carrier_date DESC NULLS LAST, order_delivered_customer_date DESC NULLS LAST, order_estimated_delivery_date DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, batch_name DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST) = 1),
i0 AS (SELECT * FROM order_items QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY updated_at DESC NULLS LAST, _sdc_sequence DESC NULLS LAST, product_id DESC NULLS LAST, seller_id DESC NULLS LAST, shipping_limit_date DESC NULLS LAST, price DESC NULLS LAST, freight_value DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, batch_name DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST) = 1), p0 AS (SELECT * FROM order_payments QUALIFY row_number() OVER (PARTITION BY order_id, payment_sequential ORDER BY updated_at DESC NULLS LAST, _sdc_sequence DESC NULLS LAST, payment_type DESC NULLS LAST, payment_installments DESC NULLS LAST, payment_value DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, batch_name DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST) = 1),
i AS (SELECT * FROM i0 WHERE order_item_id IS NOT NULL AND product_id IS NOT NULL AND seller_id IS NOT NULL),
p AS (SELECT * FROM p0 QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY payment_sequential DESC) = 1)
SELECT o.order_id AS id, o.customer_id, lower(coalesce(o.order_status, 'unavailable')) AS order_status, o.order_purchase_timestamp,
  o.order_delivered_customer_date, o.order_estimated_delivery_date, i.order_item_id, i.product_id, i.seller_id,
  CASE WHEN i.price > 0 THEN i.price END AS price, CASE WHEN i.freight_value >= 0 THEN i.freight_value END AS freight_value,
  p.payment_sequential, CASE WHEN p.order_id IS NOT NULL THEN coalesce(lower(trim(p.payment_type)), 'not_defined') END AS payment_type,
  p.payment_installments, p.payment_value,
  coalesce(lower(trim(p.payment_type)), 'not_defined') = 'not_defined' OR p.payment_value IS NULL AS has_missing_payment_info,
  TIMESTAMPTZ '2018-11-01 00:00:00+00' AS cleaned_at
FROM o LEFT JOIN i ON i.order_id = o.order_id LEFT JOIN p ON p.order_id = o.order_id
