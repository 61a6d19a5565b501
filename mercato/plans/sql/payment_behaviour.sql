WITH c_order_payments AS (SELECT * FROM (SELECT * FROM order_payments QUALIFY row_number() OVER (PARTITION BY order_id, payment_sequential ORDER BY updated_at DESC NULLS LAST, _sdc_sequence DESC NULLS LAST, payment_type DESC NULLS LAST, payment_installments DESC NULLS LAST, payment_value DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, batch_name DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST) = 1) WHERE NOT coalesce(is_deleted, false))
SELECT coalesce(lower(trim(payment_type)), 'not_defined') AS payment_type, payment_installments, count(*) AS payments,
  count(DISTINCT order_id) AS orders, coalesce(sum(payment_value), 0) AS total_value, avg(payment_value) AS avg_value
FROM c_order_payments GROUP BY 1, 2
