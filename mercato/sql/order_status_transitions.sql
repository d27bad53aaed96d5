-- uses: feed_records
WITH s AS (
  SELECT order_id, order_status AS to_status,
         lag(order_status) OVER w AS from_status, row_number() OVER w AS rn
  FROM feed_records WINDOW w AS (PARTITION BY order_id ORDER BY kafka_timestamp, part, off)
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT order_id) AS orders
FROM s WHERE rn = 1 OR from_status IS DISTINCT FROM to_status
GROUP BY 1, 2
