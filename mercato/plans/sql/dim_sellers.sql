WITH s AS (SELECT * FROM sellers QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY updated_at DESC NULLS LAST, _sdc_sequence DESC NULLS LAST, seller_zip_code_prefix DESC NULLS LAST, seller_city DESC NULLS LAST, seller_state DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, batch_name DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST) = 1),
g AS (SELECT * FROM geolocation QUALIFY row_number() OVER (PARTITION BY geolocation_zip_code_prefix ORDER BY updated_at DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST, _sdc_sequence DESC NULLS LAST, geolocation_lat DESC NULLS LAST, geolocation_lng DESC NULLS LAST, geolocation_city DESC NULLS LAST, geolocation_state DESC NULLS LAST, batch_name DESC NULLS LAST, source_file DESC NULLS LAST) = 1)
SELECT s.seller_id, s.seller_zip_code_prefix, coalesce(g.geolocation_city, s.seller_city) AS city, s.seller_state,
  g.geolocation_lat AS lat, g.geolocation_lng AS lng, g.geolocation_city AS geo_city, g.geolocation_state AS geo_state
FROM s LEFT JOIN g ON g.geolocation_zip_code_prefix = s.seller_zip_code_prefix
