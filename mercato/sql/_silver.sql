-- Clean orders: latest record per payload order_id, then customer required.
SELECT order_id, customer_id, order_status,
       order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
       order_delivered_customer_date, order_estimated_delivery_date,
       kafka_timestamp, 'silver' AS layer
FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id
                               ORDER BY kafka_timestamp DESC, part DESC, off DESC) AS rn
  FROM (
    SELECT part, off, kafka_timestamp,
           CASE WHEN f_order_id IN ('NaN', '"NaN"') THEN NULL ELSE f_order_id END AS order_id,
           CASE WHEN f_customer_id IN ('NaN', '"NaN"') THEN NULL ELSE f_customer_id END AS customer_id,
           CASE WHEN f_order_status IN ('NaN', '"NaN"') THEN NULL ELSE f_order_status END AS order_status,
           CAST(CASE WHEN regexp_matches(t1, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:?\d{2})?$')
                THEN try_strptime(regexp_replace(regexp_replace(t1, 'Z$', '+00:00'), '^(\d{4}-\d{2}-\d{2})T', '\1 ') || CASE WHEN regexp_matches(t1, '(Z|[+-]\d{2}:?\d{2})$') THEN '' ELSE '+00:00' END,
                                  ['%Y-%m-%d %H:%M:%S%z', '%Y-%m-%d %H:%M:%S.%f%z']) END AS TIMESTAMPTZ) AS order_purchase_timestamp,
           CAST(CASE WHEN regexp_matches(t2, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:?\d{2})?$')
                THEN try_strptime(regexp_replace(regexp_replace(t2, 'Z$', '+00:00'), '^(\d{4}-\d{2}-\d{2})T', '\1 ') || CASE WHEN regexp_matches(t2, '(Z|[+-]\d{2}:?\d{2})$') THEN '' ELSE '+00:00' END,
                                  ['%Y-%m-%d %H:%M:%S%z', '%Y-%m-%d %H:%M:%S.%f%z']) END AS TIMESTAMPTZ) AS order_approved_at,
           CAST(CASE WHEN regexp_matches(t3, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:?\d{2})?$')
                THEN try_strptime(regexp_replace(regexp_replace(t3, 'Z$', '+00:00'), '^(\d{4}-\d{2}-\d{2})T', '\1 ') || CASE WHEN regexp_matches(t3, '(Z|[+-]\d{2}:?\d{2})$') THEN '' ELSE '+00:00' END,
                                  ['%Y-%m-%d %H:%M:%S%z', '%Y-%m-%d %H:%M:%S.%f%z']) END AS TIMESTAMPTZ) AS order_delivered_carrier_date,
           CAST(CASE WHEN regexp_matches(t4, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:?\d{2})?$')
                THEN try_strptime(regexp_replace(regexp_replace(t4, 'Z$', '+00:00'), '^(\d{4}-\d{2}-\d{2})T', '\1 ') || CASE WHEN regexp_matches(t4, '(Z|[+-]\d{2}:?\d{2})$') THEN '' ELSE '+00:00' END,
                                  ['%Y-%m-%d %H:%M:%S%z', '%Y-%m-%d %H:%M:%S.%f%z']) END AS TIMESTAMPTZ) AS order_delivered_customer_date,
           CAST(CASE WHEN regexp_matches(t5, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:?\d{2})?$')
                THEN try_strptime(regexp_replace(regexp_replace(t5, 'Z$', '+00:00'), '^(\d{4}-\d{2}-\d{2})T', '\1 ') || CASE WHEN regexp_matches(t5, '(Z|[+-]\d{2}:?\d{2})$') THEN '' ELSE '+00:00' END,
                                  ['%Y-%m-%d %H:%M:%S%z', '%Y-%m-%d %H:%M:%S.%f%z']) END AS TIMESTAMPTZ) AS order_estimated_delivery_date
    FROM (
      SELECT part, off, kafka_timestamp,
             json_extract_string(j, '$.order_id') AS f_order_id,
             json_extract_string(j, '$.customer_id') AS f_customer_id,
             json_extract_string(j, '$.order_status') AS f_order_status,
             CASE WHEN json_extract_string(j, '$.order_purchase_timestamp') IN ('NaN', '"NaN"') THEN NULL ELSE json_extract_string(j, '$.order_purchase_timestamp') END AS t1,
             CASE WHEN json_extract_string(j, '$.order_approved_at') IN ('NaN', '"NaN"') THEN NULL ELSE json_extract_string(j, '$.order_approved_at') END AS t2,
             CASE WHEN json_extract_string(j, '$.order_delivered_carrier_date') IN ('NaN', '"NaN"') THEN NULL ELSE json_extract_string(j, '$.order_delivered_carrier_date') END AS t3,
             CASE WHEN json_extract_string(j, '$.order_delivered_customer_date') IN ('NaN', '"NaN"') THEN NULL ELSE json_extract_string(j, '$.order_delivered_customer_date') END AS t4,
             CASE WHEN json_extract_string(j, '$.order_estimated_delivery_date') IN ('NaN', '"NaN"') THEN NULL ELSE json_extract_string(j, '$.order_estimated_delivery_date') END AS t5
      FROM (
        SELECT "partition" AS part, "offset" AS off, "timestamp" AS kafka_timestamp,
               CASE WHEN fixed IS NOT NULL AND trim(fixed) LIKE '{%}' AND json_valid(fixed)
                    AND json_type(fixed::JSON) = 'OBJECT' THEN fixed::JSON END AS j
        FROM (
          SELECT *, regexp_replace(decode(value), ':(\s*)NaN(\s*)([,}])', ':\1null\2\3', 'g') AS fixed
          FROM order_feed
        )
      )
    )
  )
  WHERE order_id IS NOT NULL
)
WHERE rn = 1 AND customer_id IS NOT NULL
