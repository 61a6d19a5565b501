WITH c_shop_orders AS (SELECT * FROM (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, _sdc_sequence DESC NULLS LAST, customer_id DESC NULLS LAST, order_status DESC NULLS LAST, order_purchase_timestamp DESC NULLS LAST, order_approved_at DESC NULLS LAST, order_delivered_carrier_date DESC NULLS LAST, order_delivered_customer_date DESC NULLS LAST, order_estimated_delivery_date DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, batch_name DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST) = 1) WHERE NOT coalesce(is_deleted, false)),
c_order_items AS (SELECT * FROM (SELECT * FROM order_items QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY updated_at DESC NULLS LAST, _sdc_sequence DESC NULLS LAST, product_id DESC NULLS LAST, seller_id DESC NULLS LAST, shipping_limit_date DESC NULLS LAST, price DESC NULLS LAST, freight_value DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, batch_name DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST) = 1) WHERE NOT coalesce(is_deleted, false)),
act AS (SELECT DISTINCT i.seller_id,
  CAST(date_trunc('month', (o.order_purchase_timestamp) AT TIME ZONE 'UTC') AS DATE) AS sale_month
  FROM c_order_items i JOIN c_shop_orders o ON o.order_id = i.order_id
  WHERE o.order_purchase_timestamp IS NOT NULL AND i.seller_id IS NOT NULL),
f AS (SELECT seller_id, min(sale_month) AS cohort_month FROM act GROUP BY 1),
a AS (SELECT f.cohort_month, CAST((year(act.sale_month) - year(f.cohort_month)) * 12
    + month(act.sale_month) - month(f.cohort_month) AS INTEGER) AS months_since, count(*) AS active
  FROM act JOIN f ON f.seller_id = act.seller_id GROUP BY 1, 2),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT a.cohort_month, months_since, active, cohort_size, CAST(active AS DOUBLE) / cohort_size AS retention
FROM a JOIN s ON s.cohort_month = a.cohort_month
