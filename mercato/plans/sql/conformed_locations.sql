WITH c_buyers AS (SELECT * FROM (SELECT * FROM buyers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST, _sdc_sequence DESC NULLS LAST, customer_unique_id DESC NULLS LAST, customer_zip_code_prefix DESC NULLS LAST, customer_city DESC NULLS LAST, customer_state DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, batch_name DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST) = 1) WHERE NOT coalesce(is_deleted, false)),
c_sellers AS (SELECT * FROM (SELECT * FROM sellers QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY updated_at DESC NULLS LAST, _sdc_sequence DESC NULLS LAST, seller_zip_code_prefix DESC NULLS LAST, seller_city DESC NULLS LAST, seller_state DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, batch_name DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST) = 1) WHERE NOT coalesce(is_deleted, false))
SELECT 'buyer' AS party, customer_id AS party_id, customer_zip_code_prefix AS zip_code_prefix,
  nullif(lower(trim(regexp_replace(customer_city, '\s+', ' ', 'g'))), '') AS city, nullif(upper(trim(customer_state)), '') AS state FROM c_buyers
UNION ALL
SELECT 'seller', seller_id, seller_zip_code_prefix,
  nullif(lower(trim(regexp_replace(seller_city, '\s+', ' ', 'g'))), ''), nullif(upper(trim(seller_state)), '') FROM c_sellers
