WITH g AS (SELECT *, lower(trim(geolocation_city)) AS city_n FROM geolocation),
c AS (SELECT geolocation_zip_code_prefix AS z, city_n, count(*) AS n FROM g WHERE city_n IS NOT NULL GROUP BY 1, 2),
s AS (SELECT geolocation_zip_code_prefix AS z, geolocation_state AS st, count(*) AS n FROM g WHERE geolocation_state IS NOT NULL GROUP BY 1, 2),
cm AS (SELECT z, arg_min(city_n, (-n, city_n)) AS city FROM c GROUP BY z),
sm AS (SELECT z, arg_min(st, (-n, st)) AS state FROM s GROUP BY z)
SELECT g.geolocation_zip_code_prefix AS zip_code_prefix, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng,
  count(*) AS points, any_value(cm.city) AS city, any_value(sm.state) AS state
FROM g LEFT JOIN cm ON cm.z = g.geolocation_zip_code_prefix LEFT JOIN sm ON sm.z = g.geolocation_zip_code_prefix
GROUP BY 1
