-- uses: fact_orders, dim_customer, feed_parsed
SELECT 'fact_orders' AS table_name, 'not_null' AS check_type, 'order_id' AS column_name,
       count(*) FILTER (WHERE order_id IS NULL) AS observed, count(*) FILTER (WHERE order_id IS NULL) = 0 AS success FROM fact_orders
UNION ALL SELECT 'fact_orders', 'not_null', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL), count(*) FILTER (WHERE customer_id IS NULL) = 0 FROM fact_orders
UNION ALL SELECT 'fact_orders', 'unique', 'order_id', coalesce(sum(n), 0), coalesce(sum(n), 0) = 0
  FROM (SELECT count(*) AS n FROM fact_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)
UNION ALL SELECT 'fact_orders', 'in_set', 'order_status',
  count(*) FILTER (WHERE order_status NOT IN ('delivered', 'shipped', 'canceled', 'processing', 'unavailable', 'invoiced', 'approved', 'created')),
  count(*) FILTER (WHERE order_status NOT IN ('delivered', 'shipped', 'canceled', 'processing', 'unavailable', 'invoiced', 'approved', 'created')) = 0 FROM fact_orders
UNION ALL SELECT 'fact_orders', 'row_count', 'table', count(*),
  count(*) BETWEEN 0.9 * (SELECT count(DISTINCT order_id) FROM feed_parsed) AND 1.1 * (SELECT count(DISTINCT order_id) FROM feed_parsed) FROM fact_orders
UNION ALL SELECT 'fact_orders', 'not_null', 'order_purchase_timestamp', count(*) FILTER (WHERE order_purchase_timestamp IS NULL),
  count(*) FILTER (WHERE order_purchase_timestamp IS NULL) = 0 FROM fact_orders
UNION ALL SELECT 'dim_customer', 'not_null', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL), count(*) FILTER (WHERE customer_id IS NULL) = 0 FROM dim_customer
UNION ALL SELECT 'dim_customer', 'unique', 'customer_id', coalesce(sum(n), 0), coalesce(sum(n), 0) = 0
  FROM (SELECT count(*) AS n FROM dim_customer WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1)
UNION ALL SELECT 'dim_customer', 'not_null', 'customer_state', count(*) FILTER (WHERE customer_state IS NULL), count(*) FILTER (WHERE customer_state IS NULL) = 0 FROM dim_customer
UNION ALL SELECT 'dim_customer', 'row_count', 'table', count(*),
  count(*) BETWEEN 0.9 * (SELECT count(DISTINCT customer_id) FROM customer_extract) AND 1.1 * (SELECT count(DISTINCT customer_id) FROM customer_extract) FROM dim_customer
