WITH c_products AS (SELECT * FROM (SELECT * FROM products QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC NULLS LAST, _sdc_sequence DESC NULLS LAST, product_category_name DESC NULLS LAST, product_name_lenght DESC NULLS LAST, product_description_lenght DESC NULLS LAST, product_photos_qty DESC NULLS LAST, product_weight_g DESC NULLS LAST, product_length_cm DESC NULLS LAST, product_height_cm DESC NULLS LAST, product_width_cm DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, batch_name DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST) = 1) WHERE NOT coalesce(is_deleted, false)), c_shop_orders AS (SELECT * FROM (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, _sdc_sequence DESC NULLS LAST, customer_id DESC NULLS LAST, order_status DESC NULLS LAST, order_purchase_timestamp DESC NULLS LAST, order_approved_at DESC NULLS LAST, order_delivered_carrier_date DESC NULLS LAST, order_delivered_customer_date DESC NULLS LAST, order_estimated_delivery_date DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, batch_name DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST) = 1) WHERE NOT coalesce(is_deleted, false)),
c_order_items AS (SELECT * FROM (SELECT * FROM order_items QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY updated_at DESC NULLS LAST, _sdc_sequence DESC NULLS LAST, product_id DESC NULLS LAST, seller_id DESC NULLS LAST, shipping_limit_date DESC NULLS LAST, price DESC NULLS LAST, freight_value DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, batch_name DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST) = 1) WHERE NOT coalesce(is_deleted, false)),
c_sellers AS (SELECT * FROM (SELECT * FROM sellers QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY updated_at DESC NULLS LAST, _sdc_sequence DESC NULLS LAST, seller_zip_code_prefix DESC NULLS LAST, seller_city DESC NULLS LAST, seller_state DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, batch_name DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST) = 1) WHERE NOT coalesce(is_deleted, false)),
c_buyers AS (SELECT * FROM (SELECT * FROM buyers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST, _sdc_sequence DESC NULLS LAST, customer_unique_id DESC NULLS LAST, customer_zip_code_prefix DESC NULLS LAST, customer_city DESC NULLS LAST, customer_state DESC NULLS LAST, is_deleted DESC NULLS LAST, created_at DESC NULLS LAST, source_file DESC NULLS LAST, batch_name DESC NULLS LAST, _sdc_batched_at DESC NULLS LAST) = 1) WHERE NOT coalesce(is_deleted, false)),
cent AS (SELECT geolocation_zip_code_prefix AS zip, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
  FROM geolocation GROUP BY 1),
l AS (SELECT i.price, i.freight_value, sc.lat AS s_lat, sc.lng AS s_lng, bc.lat AS b_lat, bc.lng AS b_lng,
  CASE WHEN p.product_weight_g > 0 THEN CAST(p.product_weight_g AS DOUBLE) END AS weight_g
  FROM c_order_items i JOIN c_shop_orders o ON o.order_id = i.order_id
  LEFT JOIN c_sellers s ON s.seller_id = i.seller_id LEFT JOIN cent sc ON sc.zip = s.seller_zip_code_prefix
  LEFT JOIN c_buyers b ON b.customer_id = o.customer_id LEFT JOIN cent bc ON bc.zip = b.customer_zip_code_prefix
  LEFT JOIN c_products p ON p.product_id = i.product_id),
d AS (SELECT *, 2 * 6371.0 * asin(sqrt(least(
    pow(sin((radians(b_lat) - radians(s_lat)) / 2), 2)
    + cos(radians(s_lat)) * cos(radians(b_lat)) * pow(sin((radians(b_lng) - radians(s_lng)) / 2), 2), 1.0))) AS km FROM l),
b AS (SELECT *, CASE WHEN km >= 2000 THEN '2000+' WHEN km >= 1000 THEN '1000-2000' WHEN km >= 500 THEN '500-1000'
    WHEN km >= 200 THEN '200-500' WHEN km >= 50 THEN '50-200' WHEN km >= 0 THEN '0-50' ELSE 'unknown' END AS distance_band,
  CASE WHEN km >= 2000 THEN 5 WHEN km >= 1000 THEN 4 WHEN km >= 500 THEN 3 WHEN km >= 200 THEN 2 WHEN km >= 50 THEN 1
    WHEN km >= 0 THEN 0 ELSE 6 END AS band_order FROM d)
SELECT distance_band, band_order, count(*) AS lines, avg(km) AS mean_km, avg(CAST(freight_value AS DOUBLE)) AS mean_freight,
  sum(CAST(freight_value AS DOUBLE)) FILTER (WHERE weight_g IS NOT NULL AND freight_value IS NOT NULL)
    / nullif(sum(weight_g / 1000.0) FILTER (WHERE weight_g IS NOT NULL AND freight_value IS NOT NULL), 0) AS freight_per_kg,
  sum(CAST(freight_value AS DOUBLE)) / nullif(sum(CAST(price AS DOUBLE)), 0) AS freight_share_of_price
FROM b GROUP BY 1, 2
