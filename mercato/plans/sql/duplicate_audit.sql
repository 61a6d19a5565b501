SELECT 'shop_orders' AS table_name, 'order_id' AS key_columns, (SELECT count(*) FROM shop_orders) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT order_id FROM shop_orders)) AS distinct_keys, (SELECT count(*) FROM shop_orders) - (SELECT count(*) FROM (SELECT DISTINCT order_id FROM shop_orders)) AS duplicate_rows, (SELECT count(*) FROM shop_orders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS exact_copies
UNION ALL
SELECT 'order_items' AS table_name, 'order_id,order_item_id' AS key_columns, (SELECT count(*) FROM order_items) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT order_id,order_item_id FROM order_items)) AS distinct_keys, (SELECT count(*) FROM order_items) - (SELECT count(*) FROM (SELECT DISTINCT order_id,order_item_id FROM order_items)) AS duplicate_rows, (SELECT count(*) FROM order_items) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)) AS exact_copies
UNION ALL
SELECT 'order_payments' AS table_name, 'order_id,payment_sequential' AS key_columns, (SELECT count(*) FROM order_payments) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT order_id,payment_sequential FROM order_payments)) AS distinct_keys, (SELECT count(*) FROM order_payments) - (SELECT count(*) FROM (SELECT DISTINCT order_id,payment_sequential FROM order_payments)) AS duplicate_rows, (SELECT count(*) FROM order_payments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_payments)) AS exact_copies
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_id' AS key_columns, (SELECT count(*) FROM order_reviews) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT review_id FROM order_reviews)) AS distinct_keys, (SELECT count(*) FROM order_reviews) - (SELECT count(*) FROM (SELECT DISTINCT review_id FROM order_reviews)) AS duplicate_rows, (SELECT count(*) FROM order_reviews) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_reviews)) AS exact_copies
UNION ALL
SELECT 'buyers' AS table_name, 'customer_id' AS key_columns, (SELECT count(*) FROM buyers) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM buyers)) AS distinct_keys, (SELECT count(*) FROM buyers) - (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM buyers)) AS duplicate_rows, (SELECT count(*) FROM buyers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM buyers)) AS exact_copies
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS key_columns, (SELECT count(*) FROM products) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT product_id FROM products)) AS distinct_keys, (SELECT count(*) FROM products) - (SELECT count(*) FROM (SELECT DISTINCT product_id FROM products)) AS duplicate_rows, (SELECT count(*) FROM products) - (SELECT count(*) FROM (SELECT DISTINCT * FROM products)) AS exact_copies
UNION ALL
SELECT 'sellers' AS table_name, 'seller_id' AS key_columns, (SELECT count(*) FROM sellers) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT seller_id FROM sellers)) AS distinct_keys, (SELECT count(*) FROM sellers) - (SELECT count(*) FROM (SELECT DISTINCT seller_id FROM sellers)) AS duplicate_rows, (SELECT count(*) FROM sellers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sellers)) AS exact_copies
UNION ALL
SELECT 'geolocation' AS table_name, '*' AS key_columns, (SELECT count(*) FROM geolocation) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM geolocation)) AS distinct_keys, (SELECT count(*) FROM geolocation) - (SELECT count(*) FROM (SELECT DISTINCT * FROM geolocation)) AS duplicate_rows, (SELECT count(*) FROM geolocation) - (SELECT count(*) FROM (SELECT DISTINCT * FROM geolocation)) AS exact_copies
UNION ALL
SELECT 'category_translation' AS table_name, 'product_category_name' AS key_columns, (SELECT count(*) FROM category_translation) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT product_category_name FROM category_translation)) AS distinct_keys, (SELECT count(*) FROM category_translation) - (SELECT count(*) FROM (SELECT DISTINCT product_category_name FROM category_translation)) AS duplicate_rows, (SELECT count(*) FROM category_translation) - (SELECT count(*) FROM (SELECT DISTINCT * FROM category_translation)) AS exact_copies
