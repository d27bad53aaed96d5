-- uses: silver
SELECT * EXCLUDE (kafka_timestamp, layer), kafka_timestamp, layer FROM silver
