WITH c_shop_orders AS (SELECT * FROM (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, _sdc_sequence DESC NULLS LAST, customer_id DESC NULLS LAST, order_status DESC NULLS LAST, order_purchase_timestamp DESC NULLS LAST, order_approved_at DESC NULLS LAST, order_delivered_carrier_date DESC NULLS LAST, order_delivered_customer_date DESC NULLS LAST, order_estimated_delivery_date DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, batch_name DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST) = 1) WHERE NOT coalesce(is_deleted, false)),
c_order_items AS (SELECT * FROM (SELECT * FROM order_items QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY updated_at DESC NULLS LAST, _sdc_sequence DESC NULLS LAST, product_id DESC NULLS LAST, seller_id DESC NULLS LAST, shipping_limit_date DESC NULLS LAST, price DESC NULLS LAST, freight_value DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, batch_name DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST) = 1) WHERE NOT coalesce(is_deleted, false)),
v AS (SELECT * FROM products QUALIFY row_number() OVER (PARTITION BY product_id, updated_at ORDER BY _sdc_sequence DESC NULLS LAST, product_category_name DESC NULLS LAST, product_name_lenght DESC NULLS LAST, product_description_lenght DESC NULLS LAST, product_photos_qty DESC NULLS LAST, product_weight_g DESC NULLS LAST) = 1),
l AS (SELECT i.order_id, i.order_item_id, i.product_id, i.price, o.order_purchase_timestamp AS sold
  FROM c_order_items i JOIN c_shop_orders o USING (order_id)),
-- The latest version at or before the purchase, else the earliest one.
m AS (SELECT l.*, v.product_category_name AS category_as_sold, v.product_weight_g AS weight_as_sold
  FROM l LEFT JOIN v ON v.product_id = l.product_id
  QUALIFY row_number() OVER (PARTITION BY l.order_id, l.order_item_id ORDER BY coalesce(v.updated_at <= sold, false) DESC,
    CASE WHEN v.updated_at <= sold THEN -epoch_us(v.updated_at) ELSE epoch_us(v.updated_at) END) = 1),
today AS (SELECT product_id, product_category_name AS category_now FROM v
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC) = 1)
SELECT order_id, order_item_id, m.product_id, price, category_as_sold, weight_as_sold, category_now,
  category_as_sold IS DISTINCT FROM category_now AS recategorised
FROM m LEFT JOIN today ON today.product_id = m.product_id
