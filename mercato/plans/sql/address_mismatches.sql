WITH c_buyers AS (SELECT * FROM (SELECT * FROM buyers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST, _sdc_sequence DESC NULLS LAST, customer_unique_id DESC NULLS LAST, customer_zip_code_prefix DESC NULLS LAST, customer_city DESC NULLS LAST, customer_state DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, batch_name DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST) = 1) WHERE NOT is_deleted),
c_sellers AS (SELECT * FROM (SELECT * FROM sellers QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY updated_at DESC NULLS LAST, _sdc_sequence DESC NULLS LAST, seller_zip_code_prefix DESC NULLS LAST, seller_city DESC NULLS LAST, seller_state DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, batch_name DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST) = 1) WHERE NOT is_deleted),
points AS (SELECT DISTINCT geolocation_zip_code_prefix AS zip, geolocation_lat, geolocation_lng, geolocation_city, geolocation_state FROM geolocation),
places AS (SELECT zip, nullif(trim(regexp_replace(lower(strip_accents(geolocation_city)), '\s+', ' ', 'g')), '') AS city,
  nullif(upper(trim(geolocation_state)), '') AS state FROM points),
cities AS (SELECT zip, city AS zip_city FROM places WHERE city IS NOT NULL GROUP BY zip, city QUALIFY row_number() OVER (PARTITION BY zip ORDER BY count(*) DESC, city) = 1),
states AS (SELECT zip, state AS zip_state FROM places WHERE state IS NOT NULL GROUP BY zip, state QUALIFY row_number() OVER (PARTITION BY zip ORDER BY count(*) DESC, state) = 1),
parties AS (SELECT 'buyer' AS party, customer_id AS party_id, customer_zip_code_prefix AS zip, customer_city AS city, customer_state AS state FROM c_buyers
  UNION ALL SELECT 'seller', seller_id, seller_zip_code_prefix, seller_city, seller_state FROM c_sellers)
SELECT party, party_id, city, state, zip_city, zip_state,
  zip_city IS NOT NULL AND nullif(trim(regexp_replace(lower(strip_accents(city)), '\s+', ' ', 'g')), '') IS DISTINCT FROM zip_city AS city_differs,
  zip_state IS NOT NULL AND nullif(upper(trim(state)), '') IS DISTINCT FROM zip_state AS state_differs
FROM parties LEFT JOIN cities USING (zip) LEFT JOIN states USING (zip) WHERE city_differs OR state_differs
