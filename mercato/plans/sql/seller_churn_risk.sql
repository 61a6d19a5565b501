WITH c_shop_orders AS (SELECT * FROM (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, _sdc_sequence DESC NULLS LAST, customer_id DESC NULLS LAST, order_status DESC NULLS LAST, order_purchase_timestamp DESC NULLS LAST, order_approved_at DESC NULLS LAST, order_delivered_carrier_date DESC NULLS LAST, order_delivered_customer_date DESC NULLS LAST, order_estimated_delivery_date DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, batch_name DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST) = 1) WHERE NOT coalesce(is_deleted, false)),
c_order_items AS (SELECT * FROM (SELECT * FROM order_items QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY updated_at DESC NULLS LAST, _sdc_sequence DESC NULLS LAST, product_id DESC NULLS LAST, seller_id DESC NULLS LAST, shipping_limit_date DESC NULLS LAST, price DESC NULLS LAST, freight_value DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, batch_name DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST) = 1) WHERE NOT coalesce(is_deleted, false)),
lines AS (SELECT i.*, lower(trim(o.order_status)) AS order_status, o.customer_id, o.order_purchase_timestamp,
  o.order_delivered_customer_date, o.order_estimated_delivery_date
  FROM c_order_items i JOIN c_shop_orders o ON o.order_id = i.order_id),
sold AS (SELECT seller_id, CAST(date_trunc('month', (order_purchase_timestamp) AT TIME ZONE 'UTC') AS DATE) AS month, count(*) AS n, CAST(coalesce(sum(price), 0) AS DOUBLE) AS revenue FROM lines GROUP BY 1, 2),
months AS (SELECT seller_id, first, CAST(unnest(generate_series(first, (SELECT max(CAST(date_trunc('month', (order_purchase_timestamp) AT TIME ZONE 'UTC') AS DATE)) FROM c_shop_orders), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM (SELECT seller_id, min(month) AS first FROM sold GROUP BY 1)),
past AS (SELECT m.seller_id, m.month, m.first, coalesce(max(s.n) FILTER (s.month = m.month), 0) AS lines,
  coalesce(sum(s.n) FILTER (s.month < m.month), 0) / 3.0::DOUBLE AS trailing_mean_lines,
  coalesce(sum(s.revenue) FILTER (s.month < m.month), 0) / 3 AS revenue_at_risk
  FROM months m LEFT JOIN sold s ON s.seller_id = m.seller_id AND s.month BETWEEN m.month - INTERVAL 3 MONTH AND m.month GROUP BY 1, 2, 3)
SELECT seller_id, month, lines, trailing_mean_lines, revenue_at_risk FROM past
WHERE month >= first + INTERVAL 3 MONTH AND lines * 2 < trailing_mean_lines
