WITH c_shop_orders AS (SELECT * FROM (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, _sdc_sequence DESC NULLS LAST, customer_id DESC NULLS LAST, order_status DESC NULLS LAST, order_purchase_timestamp DESC NULLS LAST, order_approved_at DESC NULLS LAST, order_delivered_carrier_date DESC NULLS LAST, order_delivered_customer_date DESC NULLS LAST, order_estimated_delivery_date DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, batch_name DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST) = 1) WHERE NOT coalesce(is_deleted, false)),
c_order_items AS (SELECT * FROM (SELECT * FROM order_items QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY updated_at DESC NULLS LAST, _sdc_sequence DESC NULLS LAST, product_id DESC NULLS LAST, seller_id DESC NULLS LAST, shipping_limit_date DESC NULLS LAST, price DESC NULLS LAST, freight_value DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, batch_name DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST) = 1) WHERE NOT coalesce(is_deleted, false)),
o AS (SELECT o.order_id, o.order_purchase_timestamp AT TIME ZONE 'UTC' AS ts,
  coalesce((SELECT sum(price) FROM c_order_items i WHERE i.order_id = o.order_id), 0) AS revenue FROM c_shop_orders o)
SELECT 'hour' AS part, CAST(hour(ts) AS VARCHAR) AS value, count(*) AS orders, sum(revenue) AS revenue FROM o GROUP BY 1, 2
UNION ALL SELECT 'weekday', dayname(ts), count(*), sum(revenue) FROM o GROUP BY 1, 2
UNION ALL SELECT 'season', CASE WHEN month(ts) IN (12, 1, 2) THEN 'summer' WHEN month(ts) IN (3, 4, 5) THEN 'autumn'
  WHEN month(ts) IN (6, 7, 8) THEN 'winter' ELSE 'spring' END, count(*), sum(revenue) FROM o GROUP BY 1, 2
