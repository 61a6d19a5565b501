SELECT 'order_items.order_id -> shop_orders.order_id' AS relation, 'error' AS severity, count(*) AS failed_rows, count(DISTINCT x.order_id) AS distinct_orphans, count(*) = 0 AS passed
FROM order_items x WHERE x.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders y WHERE y.order_id = x.order_id)
UNION ALL
SELECT 'order_items.product_id -> products.product_id' AS relation, 'warn' AS severity, count(*) AS failed_rows, count(DISTINCT x.product_id) AS distinct_orphans, count(*) = 0 AS passed
FROM order_items x WHERE x.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products y WHERE y.product_id = x.product_id)
UNION ALL
SELECT 'order_items.seller_id -> sellers.seller_id' AS relation, 'warn' AS severity, count(*) AS failed_rows, count(DISTINCT x.seller_id) AS distinct_orphans, count(*) = 0 AS passed
FROM order_items x WHERE x.seller_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sellers y WHERE y.seller_id = x.seller_id)
UNION ALL
SELECT 'order_payments.order_id -> shop_orders.order_id' AS relation, 'error' AS severity, count(*) AS failed_rows, count(DISTINCT x.order_id) AS distinct_orphans, count(*) = 0 AS passed
FROM order_payments x WHERE x.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders y WHERE y.order_id = x.order_id)
UNION ALL
SELECT 'order_reviews.order_id -> shop_orders.order_id' AS relation, 'error' AS severity, count(*) AS failed_rows, count(DISTINCT x.order_id) AS distinct_orphans, count(*) = 0 AS passed
FROM order_reviews x WHERE x.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders y WHERE y.order_id = x.order_id)
UNION ALL
SELECT 'shop_orders.customer_id -> buyers.customer_id' AS relation, 'error' AS severity, count(*) AS failed_rows, count(DISTINCT x.customer_id) AS distinct_orphans, count(*) = 0 AS passed
FROM shop_orders x WHERE x.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM buyers y WHERE y.customer_id = x.customer_id)
