WITH c_order_payments AS (SELECT * FROM (SELECT * FROM order_payments QUALIFY row_number() OVER (PARTITION BY order_id, payment_sequential ORDER BY updated_at DESC NULLS LAST, _sdc_sequence DESC NULLS LAST, payment_type DESC NULLS LAST, payment_installments DESC NULLS LAST, payment_value DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, batch_name DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST) = 1) WHERE NOT coalesce(is_deleted, false)),
c_shop_orders AS (SELECT * FROM (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, _sdc_sequence DESC NULLS LAST, customer_id DESC NULLS LAST, order_status DESC NULLS LAST, order_purchase_timestamp DESC NULLS LAST, order_approved_at DESC NULLS LAST, order_delivered_carrier_date DESC NULLS LAST, order_delivered_customer_date DESC NULLS LAST, order_estimated_delivery_date DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, batch_name DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST) = 1) WHERE NOT coalesce(is_deleted, false)),
c_order_items AS (SELECT * FROM (SELECT * FROM order_items QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY updated_at DESC NULLS LAST, _sdc_sequence DESC NULLS LAST, product_id DESC NULLS LAST, seller_id DESC NULLS LAST, shipping_limit_date DESC NULLS LAST, price DESC NULLS LAST, freight_value DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, batch_name DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST) = 1) WHERE NOT coalesce(is_deleted, false)),
tot AS (SELECT order_id, sum(price) AS gmv FROM c_order_items GROUP BY order_id),
o AS (SELECT o.order_id, CAST(date_trunc('month', (o.order_purchase_timestamp) AT TIME ZONE 'UTC') AS DATE) AS order_month,
  coalesce(t.gmv, 0) AS gmv
  FROM c_shop_orders o LEFT JOIN tot t ON t.order_id = o.order_id WHERE o.order_purchase_timestamp IS NOT NULL),
p AS (SELECT p.payment_installments, o.order_month,
  CASE WHEN gmv >= 500 THEN '500+' WHEN gmv >= 200 THEN '200-500' WHEN gmv >= 100 THEN '100-200'
       WHEN gmv >= 50 THEN '50-100' ELSE '0-50' END AS value_band,
  CASE WHEN gmv >= 500 THEN 4 WHEN gmv >= 200 THEN 3 WHEN gmv >= 100 THEN 2 WHEN gmv >= 50 THEN 1 ELSE 0 END AS band_order
  FROM c_order_payments p JOIN o ON o.order_id = p.order_id WHERE lower(trim(p.payment_type)) = 'credit_card')
SELECT order_month, value_band, band_order, count(*) AS card_payments,
  count(*) FILTER (WHERE coalesce(payment_installments > 1, false)) AS installment_payments,
  avg(CAST(payment_installments AS DOUBLE)) AS mean_installments,
  CAST(count(*) FILTER (WHERE coalesce(payment_installments > 1, false)) AS DOUBLE) / count(*) AS installment_share
FROM p GROUP BY 1, 2, 3
