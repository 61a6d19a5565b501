SELECT 'status_accepted' AS check_name, count(*) AS failed_rows, count(*) = 0 AS passed FROM shop_orders
  WHERE lower(trim(order_status)) NOT IN ('approved','canceled','created','delivered','invoiced','processing','shipped','unavailable')
UNION ALL SELECT 'payment_type_accepted', count(*), count(*) = 0 FROM order_payments
  WHERE lower(trim(payment_type)) NOT IN ('boleto','credit_card','debit_card','voucher','not_defined')
UNION ALL SELECT 'review_score_range', count(*), count(*) = 0 FROM order_reviews WHERE review_score NOT BETWEEN 1 AND 5
UNION ALL SELECT 'lat_range', count(*), count(*) = 0 FROM geolocation WHERE geolocation_lat NOT BETWEEN -33.75 AND 5.27
UNION ALL SELECT 'lng_range', count(*), count(*) = 0 FROM geolocation WHERE geolocation_lng NOT BETWEEN -73.98 AND -34.79
UNION ALL SELECT 'zip_pattern', count(*), count(*) = 0 FROM buyers WHERE NOT regexp_full_match(CAST(customer_zip_code_prefix AS VARCHAR), '[0-9]{5}')
UNION ALL SELECT 'weight_range', count(*), count(*) = 0 FROM products WHERE product_weight_g NOT BETWEEN 0 AND 50000
UNION ALL SELECT 'length_range', count(*), count(*) = 0 FROM products WHERE product_length_cm NOT BETWEEN 0 AND 200
