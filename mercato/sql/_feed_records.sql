-- uses: feed_parsed
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, part, off ORDER BY kafka_timestamp) AS rn FROM feed_parsed
) WHERE rn = 1 AND order_id IS NOT NULL
