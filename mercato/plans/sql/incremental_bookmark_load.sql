WITH per AS (SELECT batch_name, max(updated_at) AS m FROM shop_orders GROUP BY 1),
bm AS (SELECT batch_name, max(m) OVER (ORDER BY batch_name ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM per),
sel AS (SELECT s.* FROM shop_orders s JOIN bm USING (batch_name) WHERE bm.before IS NULL OR s.updated_at >= bm.before)
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date, is_deleted, created_at, updated_at, source_file, batch_name, _sdc_sequence, _sdc_batched_at FROM sel QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY batch_name DESC,
  updated_at DESC NULLS LAST, _sdc_sequence DESC NULLS LAST, customer_id DESC NULLS LAST, order_status DESC NULLS LAST, order_purchase_timestamp DESC NULLS LAST, order_approved_at DESC NULLS LAST, order_delivered_carrier_date DESC NULLS LAST, order_delivered_customer_date DESC NULLS LAST, order_estimated_delivery_date DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST) = 1
