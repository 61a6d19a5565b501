WITH c_shop_orders AS (SELECT * FROM (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, _sdc_sequence DESC NULLS LAST, customer_id DESC NULLS LAST, order_status DESC NULLS LAST, order_purchase_timestamp DESC NULLS LAST, order_approved_at DESC NULLS LAST, order_delivered_carrier_date DESC NULLS LAST, order_delivered_customer_date DESC NULLS LAST, order_estimated_delivery_date DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, batch_name DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST) = 1) WHERE NOT coalesce(is_deleted, false)),
c_order_items AS (SELECT * FROM (SELECT * FROM order_items QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY updated_at DESC NULLS LAST, _sdc_sequence DESC NULLS LAST, product_id DESC NULLS LAST, seller_id DESC NULLS LAST, shipping_limit_date DESC NULLS LAST, price DESC NULLS LAST, freight_value DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, batch_name DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST) = 1) WHERE NOT coalesce(is_deleted, false)),
c_order_payments AS (SELECT * FROM (SELECT * FROM order_payments QUALIFY row_number() OVER (PARTITION BY order_id, payment_sequential ORDER BY updated_at DESC NULLS LAST, _sdc_sequence DESC NULLS LAST, payment_type DESC NULLS LAST, payment_installments DESC NULLS LAST, payment_value DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, batch_name DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST) = 1) WHERE NOT coalesce(is_deleted, false)),
o AS (SELECT o.*, lower(trim(order_status)) AS st, (SELECT sum(price) FROM c_order_items i WHERE i.order_id = o.order_id) AS price,
  EXISTS (SELECT 1 FROM c_order_payments p WHERE p.order_id = o.order_id) AS paid FROM c_shop_orders o)
SELECT 'delivered_has_date' AS check_name, count(*) AS failed_orders, count(*) = 0 AS passed FROM o WHERE st = 'delivered' AND order_delivered_customer_date IS NULL
UNION ALL SELECT 'no_future_purchase', count(*), count(*) = 0 FROM o WHERE order_purchase_timestamp > TIMESTAMPTZ '2018-11-01 00:00:00+00'
UNION ALL SELECT 'high_value_has_payment', count(*), count(*) = 0 FROM o WHERE price > 1000 AND NOT paid
UNION ALL SELECT 'lead_time_non_negative', count(*), count(*) = 0 FROM o WHERE order_delivered_customer_date < order_purchase_timestamp
UNION ALL SELECT 'timeline_invalid', count(*), count(*) = 0 FROM o WHERE coalesce(order_approved_at < order_purchase_timestamp, false)
  OR coalesce(order_delivered_carrier_date < order_approved_at, false) OR coalesce(order_delivered_customer_date < order_delivered_carrier_date, false)
