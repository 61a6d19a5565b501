WITH g AS (SELECT * FROM geolocation QUALIFY row_number() OVER (PARTITION BY geolocation_zip_code_prefix ORDER BY updated_at DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST, _sdc_sequence DESC NULLS LAST, geolocation_lat DESC NULLS LAST, geolocation_lng DESC NULLS LAST, geolocation_city DESC NULLS LAST, geolocation_state DESC NULLS LAST, batch_name DESC NULLS LAST, source_file DESC NULLS LAST) = 1)
SELECT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, geolocation_city, geolocation_state, updated_at, _sdc_sequence, _sdc_batched_at, batch_name, source_file FROM g
