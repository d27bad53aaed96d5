-- uses: feed_records
WITH entered AS (
  SELECT order_id, order_status, kafka_timestamp AS entered_at, lead(kafka_timestamp) OVER (PARTITION BY order_id ORDER BY kafka_timestamp, part, off) AS left_at
  FROM (SELECT *, lag(order_status) OVER w AS before, row_number() OVER w AS n FROM feed_records WINDOW w AS (PARTITION BY order_id ORDER BY kafka_timestamp, part, off))
  WHERE n = 1 OR before IS DISTINCT FROM order_status),
stays AS (SELECT *, epoch_us(coalesce(left_at, (SELECT max("timestamp") FROM order_feed))) - epoch_us(entered_at) AS waited FROM entered)
SELECT order_id, order_status, entered_at, left_at, waited / 3.6e9 AS waiting_hours
FROM stays WHERE order_status IN ('created', 'approved', 'invoiced', 'processing', 'shipped') AND waited > 7 * 86400000000
