WITH r AS (SELECT * FROM buyers QUALIFY row_number() OVER (PARTITION BY customer_id, updated_at ORDER BY _sdc_sequence DESC NULLS LAST, customer_unique_id DESC NULLS LAST, customer_zip_code_prefix DESC NULLS LAST, customer_city DESC NULLS LAST, customer_state DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, batch_name DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST) = 1),
v AS (SELECT *, lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) AS valid_to FROM r)
SELECT customer_id, customer_zip_code_prefix, customer_city, customer_state, updated_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM v WHERE NOT coalesce(is_deleted, false)
