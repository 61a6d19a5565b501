WITH c_shop_orders AS (SELECT * FROM (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, _sdc_sequence DESC NULLS LAST, customer_id DESC NULLS LAST, order_status DESC NULLS LAST, order_purchase_timestamp DESC NULLS LAST, order_approved_at DESC NULLS LAST, order_delivered_carrier_date DESC NULLS LAST, order_delivered_customer_date DESC NULLS LAST, order_estimated_delivery_date DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, batch_name DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST) = 1) WHERE NOT coalesce(is_deleted, false)),
c_order_items AS (SELECT * FROM (SELECT * FROM order_items QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY updated_at DESC NULLS LAST, _sdc_sequence DESC NULLS LAST, product_id DESC NULLS LAST, seller_id DESC NULLS LAST, shipping_limit_date DESC NULLS LAST, price DESC NULLS LAST, freight_value DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, batch_name DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST) = 1) WHERE NOT coalesce(is_deleted, false)),
o AS (SELECT o.order_id, o.customer_id, o.order_purchase_timestamp, (SELECT sum(price) FROM c_order_items i WHERE i.order_id = o.order_id) AS p
  FROM c_shop_orders o WHERE lower(trim(o.order_status)) = 'delivered'),
c AS (SELECT customer_id, count(DISTINCT order_id) AS frequency, round(sum(p), 2) AS monetary,
  CAST(date_diff('day', max(CAST((order_purchase_timestamp) AT TIME ZONE 'UTC' AS DATE)), DATE '2018-11-01') AS INTEGER) AS recency_days FROM o GROUP BY 1)
SELECT customer_id, frequency, monetary, recency_days,
  CASE WHEN recency_days <= 90 AND frequency >= 3 AND monetary >= 500 THEN 'Champion' WHEN recency_days <= 180 AND frequency >= 2 THEN 'Loyal'
  WHEN recency_days <= 90 THEN 'Recent' WHEN recency_days > 365 THEN 'Churned' ELSE 'At Risk' END AS segment FROM c
