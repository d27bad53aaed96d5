-- uses: silver, dim_customer, feed_parsed, fact_orders
WITH people AS (SELECT c.customer_unique_id AS id FROM fact_orders o JOIN dim_customer c USING (customer_id) GROUP BY 1
                HAVING max(order_purchase_timestamp) < TIMESTAMPTZ '2022-03-01 00:00:00+00'),
gone AS (SELECT customer_id AS id FROM dim_customer WHERE customer_unique_id IN (FROM people)),
orders AS (SELECT order_id AS id FROM feed_parsed WHERE customer_id IN (FROM gone) AND order_id IS NOT NULL
           UNION SELECT order_id FROM order_extract WHERE customer_id IN (FROM gone)),
messages AS (
  SELECT coalesce(CASE WHEN j IS NULL OR json_extract_string(j, '$.order_id') IN ('NaN', '"NaN"') THEN NULL ELSE json_extract_string(j, '$.order_id') END, decode(key)) AS order_id,
         CASE WHEN j IS NOT NULL THEN json_extract_string(j, '$.customer_id') END AS customer_id
  FROM (SELECT key, CASE WHEN fixed IS NOT NULL AND trim(fixed) LIKE '{%}' AND json_valid(fixed) AND json_type(fixed::JSON) = 'OBJECT' THEN fixed::JSON END AS j
        FROM (SELECT key, regexp_replace(decode(value), ':(\s*)NaN(\s*)([,}])', ':\1null\2\3', 'g') AS fixed FROM order_feed))),
ids AS (
  SELECT 'order_feed' AS table_name, order_id, customer_id, NULL AS person FROM messages
  UNION ALL SELECT 'order_extract', order_id, customer_id, NULL FROM order_extract
  UNION ALL SELECT 'order_line_extract', order_id, NULL, NULL FROM order_line_extract
  UNION ALL SELECT 'customer_extract', NULL, customer_id, customer_unique_id FROM customer_extract
  UNION ALL SELECT 'customer_snapshots', NULL, customer_id, customer_unique_id FROM customer_snapshots
  UNION ALL SELECT 'silver_orders', order_id, customer_id, NULL FROM silver
  UNION ALL SELECT 'dim_customer', NULL, customer_id, customer_unique_id FROM dim_customer
  UNION ALL SELECT 'fact_orders', order_id, customer_id, NULL FROM fact_orders
  UNION ALL SELECT 'fact_order_items', order_id, NULL, NULL FROM order_line_extract),
marked AS (SELECT table_name, coalesce(order_id IN (FROM orders), false) OR coalesce(customer_id IN (FROM gone), false) OR coalesce(person IN (FROM people), false) AS removed FROM ids)
SELECT table_name, count(*) AS rows_before, count(*) FILTER (removed) AS rows_removed, count(*) FILTER (NOT removed) AS rows_after FROM marked GROUP BY table_name
