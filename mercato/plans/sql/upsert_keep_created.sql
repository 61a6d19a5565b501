WITH pb AS (SELECT * FROM buyers QUALIFY row_number() OVER (PARTITION BY customer_id, batch_name ORDER BY updated_at DESC NULLS LAST, _sdc_sequence DESC NULLS LAST, customer_unique_id DESC NULLS LAST, customer_zip_code_prefix DESC NULLS LAST, customer_city DESC NULLS LAST, customer_state DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST) = 1),
last AS (SELECT * FROM pb QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY batch_name DESC) = 1),
first AS (SELECT customer_id, arg_min(created_at, batch_name) AS first_created FROM pb GROUP BY 1)
SELECT l.customer_id, l.customer_unique_id, l.customer_zip_code_prefix, l.customer_city, l.customer_state, l.is_deleted, f.first_created AS created_at, l.updated_at, l.source_file, l.batch_name, l._sdc_sequence, l._sdc_batched_at
FROM last l JOIN first f USING (customer_id)
