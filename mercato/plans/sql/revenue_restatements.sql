WITH landed AS (SELECT _sdc_batched_at AT TIME ZONE 'UTC' AS landed_at FROM shop_orders UNION ALL SELECT _sdc_batched_at AT TIME ZONE 'UTC' FROM order_items),
months AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(landed_at)), max(landed_at), INTERVAL 1 MONTH)) AS DATE) AS known_month FROM landed),
c_shop_orders AS (SELECT * FROM (SELECT * FROM shop_orders JOIN months ON _sdc_batched_at AT TIME ZONE 'UTC' < known_month + INTERVAL 1 MONTH QUALIFY row_number() OVER (PARTITION BY known_month, order_id ORDER BY updated_at DESC NULLS LAST, _sdc_sequence DESC NULLS LAST, customer_id DESC NULLS LAST, order_status DESC NULLS LAST, order_purchase_timestamp DESC NULLS LAST, order_approved_at DESC NULLS LAST, order_delivered_carrier_date DESC NULLS LAST, order_delivered_customer_date DESC NULLS LAST, order_estimated_delivery_date DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, batch_name DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST) = 1) WHERE NOT is_deleted),
c_order_items AS (SELECT * FROM (SELECT * FROM order_items JOIN months ON _sdc_batched_at AT TIME ZONE 'UTC' < known_month + INTERVAL 1 MONTH QUALIFY row_number() OVER (PARTITION BY known_month, order_id, order_item_id ORDER BY updated_at DESC NULLS LAST, _sdc_sequence DESC NULLS LAST, product_id DESC NULLS LAST, seller_id DESC NULLS LAST, shipping_limit_date DESC NULLS LAST, price DESC NULLS LAST, freight_value DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, batch_name DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST) = 1) WHERE NOT is_deleted),
sums AS (SELECT CAST(date_trunc('month', order_purchase_timestamp AT TIME ZONE 'UTC') AS DATE) AS purchase_month, known_month, count(*) AS line_count,
  coalesce(sum(price), 0) AS gmv FROM c_order_items JOIN c_shop_orders USING (known_month, order_id) GROUP BY ALL),
grid AS (SELECT purchase_month, m.known_month FROM (SELECT purchase_month, min(known_month) AS first FROM sums GROUP BY ALL) s JOIN months m ON m.known_month >= first)
SELECT purchase_month, known_month, coalesce(line_count, 0) AS line_count, coalesce(gmv, 0) AS gmv,
  coalesce(gmv, 0) - lag(coalesce(gmv, 0)) OVER (PARTITION BY purchase_month ORDER BY known_month) AS restated
FROM grid LEFT JOIN sums USING (purchase_month, known_month)
