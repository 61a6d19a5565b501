WITH c_shop_orders AS (SELECT * FROM (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, _sdc_sequence DESC NULLS LAST, customer_id DESC NULLS LAST, order_status DESC NULLS LAST, order_purchase_timestamp DESC NULLS LAST, order_approved_at DESC NULLS LAST, order_delivered_carrier_date DESC NULLS LAST, order_delivered_customer_date DESC NULLS LAST, order_estimated_delivery_date DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, batch_name DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST) = 1) WHERE NOT coalesce(is_deleted, false)),
c_order_items AS (SELECT * FROM (SELECT * FROM order_items QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY updated_at DESC NULLS LAST, _sdc_sequence DESC NULLS LAST, product_id DESC NULLS LAST, seller_id DESC NULLS LAST, shipping_limit_date DESC NULLS LAST, price DESC NULLS LAST, freight_value DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, batch_name DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST) = 1) WHERE NOT coalesce(is_deleted, false)),
c_buyers AS (SELECT * FROM (SELECT * FROM buyers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST, _sdc_sequence DESC NULLS LAST, customer_unique_id DESC NULLS LAST, customer_zip_code_prefix DESC NULLS LAST, customer_city DESC NULLS LAST, customer_state DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, batch_name DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST) = 1) WHERE NOT coalesce(is_deleted, false)),
c_products AS (SELECT * FROM (SELECT * FROM products QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC NULLS LAST, _sdc_sequence DESC NULLS LAST, product_category_name DESC NULLS LAST, product_name_lenght DESC NULLS LAST, product_description_lenght DESC NULLS LAST, product_photos_qty DESC NULLS LAST, product_weight_g DESC NULLS LAST, product_length_cm DESC NULLS LAST, product_height_cm DESC NULLS LAST, product_width_cm DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, batch_name DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST) = 1) WHERE NOT coalesce(is_deleted, false)),
o AS (SELECT *, CAST(date_trunc('month', order_purchase_timestamp AT TIME ZONE 'UTC') AS DATE) AS m FROM c_shop_orders),
v AS (
  SELECT m, 'customer_state' AS feature, coalesce(upper(trim(customer_state)), '(none)') AS value, NULL AS number FROM o LEFT JOIN c_buyers USING (customer_id)
  UNION ALL SELECT m, 'late', CAST(order_delivered_customer_date > order_estimated_delivery_date AS VARCHAR), NULL FROM o
    WHERE lower(trim(order_status)) = 'delivered' AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
  UNION ALL SELECT m, 'product_category', coalesce(product_category_name, '(none)'), NULL FROM c_order_items i JOIN o USING (order_id) LEFT JOIN c_products p ON i.product_id = p.product_id
  UNION ALL SELECT m, 'freight_value', NULL, freight_value FROM c_order_items JOIN o USING (order_id) WHERE freight_value IS NOT NULL),
months AS (SELECT DISTINCT feature, m FROM v),
sides AS (SELECT t.feature, t.m, value, number, count(*) FILTER (v.m = t.m) AS a, count(*) FILTER (v.m < t.m) AS b FROM months t JOIN v ON v.feature = t.feature AND v.m <= t.m GROUP BY ALL),
totals AS (SELECT feature, m, sum(a) AS na, sum(b) AS nb FROM sides GROUP BY ALL HAVING sum(b) > 0),
overlap AS (SELECT feature, m, 1 - sum(least(a / na, b / nb)) AS drift FROM sides JOIN totals USING (feature, m) WHERE feature <> 'freight_value' GROUP BY ALL
  UNION ALL SELECT feature, m, max(abs(x / na - y / nb)) FROM (SELECT feature, m, sum(a) OVER w AS x, sum(b) OVER w AS y FROM sides
    WHERE feature = 'freight_value' WINDOW w AS (PARTITION BY m ORDER BY number)) JOIN totals USING (feature, m) GROUP BY ALL)
SELECT m AS purchase_month, feature, na AS month_values, nb AS earlier_values, drift FROM overlap JOIN totals USING (feature, m)
