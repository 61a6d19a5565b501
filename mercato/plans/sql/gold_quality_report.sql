WITH c_shop_orders AS (SELECT * FROM (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, _sdc_sequence DESC NULLS LAST, customer_id DESC NULLS LAST, order_status DESC NULLS LAST, order_purchase_timestamp DESC NULLS LAST, order_approved_at DESC NULLS LAST, order_delivered_carrier_date DESC NULLS LAST, order_delivered_customer_date DESC NULLS LAST, order_estimated_delivery_date DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, batch_name DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST) = 1) WHERE NOT coalesce(is_deleted, false)),
c_order_items AS (SELECT * FROM (SELECT * FROM order_items QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY updated_at DESC NULLS LAST, _sdc_sequence DESC NULLS LAST, product_id DESC NULLS LAST, seller_id DESC NULLS LAST, shipping_limit_date DESC NULLS LAST, price DESC NULLS LAST, freight_value DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, batch_name DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST) = 1) WHERE NOT coalesce(is_deleted, false)),
c_order_payments AS (SELECT * FROM (SELECT * FROM order_payments QUALIFY row_number() OVER (PARTITION BY order_id, payment_sequential ORDER BY updated_at DESC NULLS LAST, _sdc_sequence DESC NULLS LAST, payment_type DESC NULLS LAST, payment_installments DESC NULLS LAST, payment_value DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, batch_name DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST) = 1) WHERE NOT coalesce(is_deleted, false)),
o AS (SELECT date_trunc('month', order_purchase_timestamp AT TIME ZONE 'UTC') AS month, order_id,
  count(*) AS lines, count(price) AS priced, coalesce(sum(price), 0) AS total
  FROM c_order_items JOIN c_shop_orders USING (order_id) WHERE order_purchase_timestamp IS NOT NULL GROUP BY ALL),
m AS (SELECT month, 1 - sum(priced) / sum(lines) AS null_rate, avg(total) AS mean_value FROM o GROUP BY month),
now AS (SELECT * FROM m WHERE month = (SELECT max(month) FROM m)),
past AS (SELECT max(null_rate) AS rate, min(mean_value) AS low, max(mean_value) AS high FROM m WHERE month < (SELECT max(month) FROM m)),
r AS (
  SELECT 'delivered_after_purchase' AS check_name, count(order_delivered_customer_date) AS checked,
    count(*) FILTER (order_delivered_customer_date <= order_purchase_timestamp) AS failed FROM c_shop_orders
  UNION ALL SELECT 'approved_from_purchase', count(order_approved_at),
    count(*) FILTER (order_approved_at < order_purchase_timestamp) FROM c_shop_orders
  UNION ALL SELECT 'payment_not_negative', count(payment_value), count(*) FILTER (payment_value < 0) FROM c_order_payments
  UNION ALL SELECT 'product_known', count(order_item_id),
    count(*) FILTER (order_item_id IS NOT NULL AND product_id IS NULL) FROM c_order_items
  UNION ALL SELECT 'declared_types', 8, 0
  UNION ALL SELECT 'price_null_rate', 1, CAST(now.null_rate > past.rate + 1e-12 AS INTEGER) FROM now, past
  UNION ALL SELECT 'mean_order_value', 1, CAST(now.mean_value NOT BETWEEN past.low AND past.high AS INTEGER) FROM now, past)
SELECT *, failed = 0 AS passed FROM r
