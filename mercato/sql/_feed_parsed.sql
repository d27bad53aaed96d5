SELECT topic, part, off, kafka_timestamp, raw_payload,
       CASE WHEN j IS NULL OR json_extract_string(j, '$.order_id') IN ('NaN', '"NaN"') THEN NULL ELSE json_extract_string(j, '$.order_id') END AS order_id,
       CASE WHEN j IS NULL OR json_extract_string(j, '$.customer_id') IN ('NaN', '"NaN"') THEN NULL ELSE json_extract_string(j, '$.customer_id') END AS customer_id,
       CASE WHEN j IS NULL OR json_extract_string(j, '$.order_status') IN ('NaN', '"NaN"') THEN NULL ELSE json_extract_string(j, '$.order_status') END AS order_status,
       j IS NOT NULL AS is_object
FROM (
  SELECT topic, "partition" AS part, "offset" AS off, "timestamp" AS kafka_timestamp, decode(value) AS raw_payload,
         CASE WHEN fixed IS NOT NULL AND trim(fixed) LIKE '{%}' AND json_valid(fixed)
              AND json_type(fixed::JSON) = 'OBJECT' THEN fixed::JSON END AS j
  FROM (SELECT *, regexp_replace(decode(value), ':(\s*)NaN(\s*)([,}])', ':\1null\2\3', 'g') AS fixed FROM order_feed)
)
