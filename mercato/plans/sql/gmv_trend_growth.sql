WITH c_shop_orders AS (SELECT * FROM (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, _sdc_sequence DESC NULLS LAST, customer_id DESC NULLS LAST, order_status DESC NULLS LAST, order_purchase_timestamp DESC NULLS LAST, order_approved_at DESC NULLS LAST, order_delivered_carrier_date DESC NULLS LAST, order_delivered_customer_date DESC NULLS LAST, order_estimated_delivery_date DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, batch_name DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST) = 1) WHERE NOT coalesce(is_deleted, false)),
c_order_items AS (SELECT * FROM (SELECT * FROM order_items QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY updated_at DESC NULLS LAST, _sdc_sequence DESC NULLS LAST, product_id DESC NULLS LAST, seller_id DESC NULLS LAST, shipping_limit_date DESC NULLS LAST, price DESC NULLS LAST, freight_value DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, batch_name DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST) = 1) WHERE NOT coalesce(is_deleted, false)),
o AS (SELECT o.order_id, CAST(date_trunc('month', (o.order_purchase_timestamp) AT TIME ZONE 'UTC') AS DATE) AS order_month,
  (SELECT sum(price) FROM c_order_items i WHERE i.order_id = o.order_id) AS gmv FROM c_shop_orders o WHERE lower(trim(o.order_status)) = 'delivered'),
m AS (SELECT order_month, coalesce(sum(gmv), 0) AS gmv, count(*) AS orders FROM o
  WHERE order_month BETWEEN DATE '2017-01-01' AND DATE '2018-08-01' GROUP BY 1)
SELECT order_month, gmv, orders, 100.0 * ((SELECT arg_max(gmv, order_month) FROM m) / (SELECT arg_min(gmv, order_month) FROM m) - 1) AS growth_pct FROM m
