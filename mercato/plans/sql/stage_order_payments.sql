WITH s AS (SELECT * FROM order_payments QUALIFY row_number() OVER (PARTITION BY order_id, payment_sequential ORDER BY updated_at DESC NULLS LAST, _sdc_sequence DESC NULLS LAST, payment_type DESC NULLS LAST, payment_installments DESC NULLS LAST, payment_value DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, batch_name DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST) = 1)
SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value, is_deleted, created_at, updated_at, source_file, batch_name, _sdc_sequence, _sdc_batched_at FROM s
