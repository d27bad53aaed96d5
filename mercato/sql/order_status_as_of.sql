-- uses: feed_records
SELECT order_id, order_status, customer_id, kafka_timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY kafka_timestamp DESC, part DESC, off DESC) AS rn
  FROM feed_records WHERE kafka_timestamp <= TIMESTAMPTZ '2022-06-30 00:00:00+00'
) WHERE rn = 1
