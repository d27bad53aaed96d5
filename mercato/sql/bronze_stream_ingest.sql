SELECT decode(key) AS order_id, decode(value) AS raw_payload, topic, "partition", "offset",
       "timestamp" AS kafka_timestamp, 'replay' AS source_system
FROM order_feed
