-- A point opens a version if it is the greatest of all points landed so far and changed after those of earlier loads.
WITH best AS (SELECT * FROM geolocation QUALIFY row_number() OVER (PARTITION BY geolocation_zip_code_prefix, batch_name
  ORDER BY updated_at DESC, _sdc_batched_at DESC NULLS LAST, _sdc_sequence DESC NULLS LAST, geolocation_lat DESC NULLS LAST,
    geolocation_lng DESC NULLS LAST, geolocation_city DESC NULLS LAST, geolocation_state DESC NULLS LAST) = 1),
opened AS (SELECT * FROM best b WHERE NOT EXISTS (SELECT 1 FROM best e
  WHERE e.geolocation_zip_code_prefix = b.geolocation_zip_code_prefix AND e.batch_name < b.batch_name AND e.updated_at >= b.updated_at)),
v AS (SELECT *, updated_at AS valid_from,
  lead(updated_at) OVER (PARTITION BY geolocation_zip_code_prefix ORDER BY updated_at) AS valid_to FROM opened)
SELECT md5(geolocation_zip_code_prefix || '-' || strftime(valid_from AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f')) AS id,
  geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, geolocation_city, geolocation_state,
  valid_from, valid_to, valid_to IS NULL AS is_current
FROM v
