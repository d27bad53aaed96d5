-- uses: feed_parsed
SELECT topic, part AS "partition", off AS "offset", kafka_timestamp, raw_payload,
       CASE WHEN raw_payload IS NULL OR raw_payload = '' THEN 'empty'
            WHEN NOT is_object THEN 'not_object' ELSE 'no_order_id' END AS reason
FROM feed_parsed WHERE order_id IS NULL
