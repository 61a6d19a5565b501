WITH c_shop_orders AS (SELECT * FROM (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, _sdc_sequence DESC NULLS LAST, customer_id DESC NULLS LAST, order_status DESC NULLS LAST, order_purchase_timestamp DESC NULLS LAST, order_approved_at DESC NULLS LAST, order_delivered_carrier_date DESC NULLS LAST, order_delivered_customer_date DESC NULLS LAST, order_estimated_delivery_date DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, batch_name DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST) = 1) WHERE NOT coalesce(is_deleted, false))
SELECT order_id,
  (epoch_us(order_approved_at) - epoch_us(order_purchase_timestamp)) / 3600e6 AS approval_hours,
  CAST(floor((epoch_us(order_delivered_carrier_date) - epoch_us(order_approved_at)) / 86400e6) AS BIGINT) AS carrier_days,
  CAST(floor((epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400e6) AS BIGINT) AS delivery_days,
  CAST(floor((epoch_us(order_estimated_delivery_date) - epoch_us(order_delivered_customer_date)) / 86400e6) AS BIGINT) AS estimate_diff_days
FROM c_shop_orders
