WITH loads AS (
SELECT 'shop_orders' AS table_name, batch_name, count(*) AS load_rows, max(_sdc_batched_at) AS loaded_at FROM shop_orders GROUP BY batch_name
  UNION ALL SELECT 'order_items' AS table_name, batch_name, count(*) AS load_rows, max(_sdc_batched_at) AS loaded_at FROM order_items GROUP BY batch_name
  UNION ALL SELECT 'order_payments' AS table_name, batch_name, count(*) AS load_rows, max(_sdc_batched_at) AS loaded_at FROM order_payments GROUP BY batch_name
  UNION ALL SELECT 'order_reviews' AS table_name, batch_name, count(*) AS load_rows, max(_sdc_batched_at) AS loaded_at FROM order_reviews GROUP BY batch_name
  UNION ALL SELECT 'buyers' AS table_name, batch_name, count(*) AS load_rows, max(_sdc_batched_at) AS loaded_at FROM buyers GROUP BY batch_name
  UNION ALL SELECT 'products' AS table_name, batch_name, count(*) AS load_rows, max(_sdc_batched_at) AS loaded_at FROM products GROUP BY batch_name
  UNION ALL SELECT 'sellers' AS table_name, batch_name, count(*) AS load_rows, max(_sdc_batched_at) AS loaded_at FROM sellers GROUP BY batch_name
  UNION ALL SELECT 'geolocation' AS table_name, batch_name, count(*) AS load_rows, max(_sdc_batched_at) AS loaded_at FROM geolocation GROUP BY batch_name),
rated AS (SELECT *, avg(load_rows) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS trailing_mean,
  (epoch_us(loaded_at) - epoch_us(lag(loaded_at) OVER w)) / 3600000000.0 AS hours_since_previous
  FROM loads WINDOW w AS (PARTITION BY table_name ORDER BY batch_name))
SELECT *, coalesce(load_rows < 0.8 * trailing_mean, false) AS volume_drop, coalesce(hours_since_previous > 26, false) AS was_stale
FROM rated
