-- What the loads of all years come to, without running them one after another.
WITH r AS (
  SELECT 'shop_orders' AS table_name, substr(batch_name, 9, 4) AS year, CAST(row(order_id) AS VARCHAR) AS key FROM shop_orders
  UNION ALL SELECT 'order_items' AS table_name, substr(batch_name, 9, 4) AS year, CAST(row(order_id, order_item_id) AS VARCHAR) AS key FROM order_items
  UNION ALL SELECT 'order_payments' AS table_name, substr(batch_name, 9, 4) AS year, CAST(row(order_id, payment_sequential) AS VARCHAR) AS key FROM order_payments
  UNION ALL SELECT 'order_reviews' AS table_name, substr(batch_name, 9, 4) AS year, CAST(row(review_id, order_id) AS VARCHAR) AS key FROM order_reviews
  UNION ALL SELECT 'buyers' AS table_name, substr(batch_name, 9, 4) AS year, CAST(row(customer_id) AS VARCHAR) AS key FROM buyers
  UNION ALL SELECT 'products' AS table_name, substr(batch_name, 9, 4) AS year, CAST(row(product_id) AS VARCHAR) AS key FROM products
  UNION ALL SELECT 'sellers' AS table_name, substr(batch_name, 9, 4) AS year, CAST(row(seller_id) AS VARCHAR) AS key FROM sellers
  UNION ALL SELECT 'geolocation' AS table_name, substr(batch_name, 9, 4) AS year, NULL AS key FROM geolocation),
y AS (SELECT table_name, year, count(*) AS n, count(DISTINCT key) AS n_keys FROM r GROUP BY ALL),
t AS (SELECT table_name, CAST(sum(n) AS BIGINT) AS n, CAST(sum(n_keys) AS BIGINT) AS loaded, arg_max(n, year) AS last_n,
  (SELECT count(DISTINCT key) FROM r WHERE r.table_name = y.table_name) AS stored FROM y GROUP BY table_name)
SELECT table_name, 'append' AS mode, 'append' AS applied_mode, n AS inserted_rows, 0 AS updated_rows, n AS target_rows FROM t
UNION ALL SELECT table_name, 'replace', 'replace', n, 0, last_n FROM t
UNION ALL SELECT table_name, 'upsert', 'upsert', stored, loaded - stored, stored FROM t WHERE table_name <> 'geolocation'
UNION ALL SELECT table_name, 'upsert', 'append', n, 0, n FROM t WHERE table_name = 'geolocation'
