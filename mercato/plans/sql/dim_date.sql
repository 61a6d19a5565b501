WITH span AS (SELECT min(CAST((order_purchase_timestamp) AT TIME ZONE 'UTC' AS DATE)) AS lo, max(CAST((order_purchase_timestamp) AT TIME ZONE 'UTC' AS DATE)) AS hi FROM shop_orders),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS full_date FROM span)
SELECT CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_key, full_date, year(full_date) AS year, quarter(full_date) AS quarter,
  month(full_date) AS month, monthname(full_date) AS month_name, CAST(strftime(full_date, '%U') AS INTEGER) AS week_of_year,
  day(full_date) AS day_of_month, dayofweek(full_date) + 1 AS day_of_week, dayname(full_date) AS day_name,
  dayofweek(full_date) IN (0, 6) AS is_weekend FROM d
