-- uses: feed_parsed
SELECT time_bucket(INTERVAL 1 HOUR, kafka_timestamp) AS window_start,
       time_bucket(INTERVAL 1 HOUR, kafka_timestamp) + INTERVAL 1 HOUR AS window_end,
       count(*) AS records, count(DISTINCT order_id) AS orders, count(*) FILTER (WHERE order_id IS NULL) AS bad_payloads
FROM feed_parsed GROUP BY 1, 2
