WITH c_shop_orders AS (SELECT * FROM (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, _sdc_sequence DESC NULLS LAST, customer_id DESC NULLS LAST, order_status DESC NULLS LAST, order_purchase_timestamp DESC NULLS LAST, order_approved_at DESC NULLS LAST, order_delivered_carrier_date DESC NULLS LAST, order_delivered_customer_date DESC NULLS LAST, order_estimated_delivery_date DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, batch_name DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST) = 1) WHERE NOT coalesce(is_deleted, false)),
c_order_items AS (SELECT * FROM (SELECT * FROM order_items QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY updated_at DESC NULLS LAST, _sdc_sequence DESC NULLS LAST, product_id DESC NULLS LAST, seller_id DESC NULLS LAST, shipping_limit_date DESC NULLS LAST, price DESC NULLS LAST, freight_value DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, batch_name DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST) = 1) WHERE NOT coalesce(is_deleted, false)),
lines AS (SELECT i.*, lower(trim(o.order_status)) AS order_status, o.customer_id, o.order_purchase_timestamp,
  o.order_delivered_customer_date, o.order_estimated_delivery_date
  FROM c_order_items i JOIN c_shop_orders o ON o.order_id = i.order_id),
o AS (SELECT order_id, count(*) AS items, CAST(coalesce(sum(freight_value), 0) AS DOUBLE) AS freight FROM lines GROUP BY 1)
SELECT count(*) AS orders, regr_slope(freight, items) AS slope, regr_intercept(freight, items) AS intercept,
  regr_r2(freight, items) AS r_squared FROM o
