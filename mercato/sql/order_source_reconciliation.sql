-- uses: silver
WITH sizes AS (
  SELECT order_id, count(*) AS extract_rows FROM order_extract GROUP BY order_id
),
texts AS (
  SELECT order_id,
         unnest(['order_purchase_timestamp', 'order_approved_at', 'order_delivered_carrier_date',
                 'order_delivered_customer_date', 'order_estimated_delivery_date']) AS difference,
         unnest([order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
                 order_delivered_customer_date, order_estimated_delivery_date]) AS t
  FROM order_extract
),
extract_times AS (
  SELECT order_id, difference,
         CAST(CASE WHEN regexp_matches(t, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:?\d{2})?$')
              THEN try_strptime(regexp_replace(regexp_replace(t, 'Z$', '+00:00'), '^(\d{4}-\d{2}-\d{2})T', '\1 ') || CASE WHEN regexp_matches(t, '(Z|[+-]\d{2}:?\d{2})$') THEN '' ELSE '+00:00' END,
                                ['%Y-%m-%d %H:%M:%S%z', '%Y-%m-%d %H:%M:%S.%f%z']) END AS TIMESTAMPTZ) AS moment
  FROM texts
),
feed_times AS (
  SELECT order_id,
         unnest(['order_purchase_timestamp', 'order_approved_at', 'order_delivered_carrier_date',
                 'order_delivered_customer_date', 'order_estimated_delivery_date']) AS difference,
         unnest([order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
                 order_delivered_customer_date, order_estimated_delivery_date]) AS moment
  FROM silver
),
compared AS (
  SELECT e.order_id, e.difference, bool_or(e.moment IS NOT DISTINCT FROM f.moment) AS agrees
  FROM extract_times e JOIN feed_times f ON e.order_id = f.order_id AND e.difference = f.difference
  GROUP BY e.order_id, e.difference
  UNION ALL
  SELECT e.order_id, 'customer_id', bool_or(e.customer_id IS NOT DISTINCT FROM s.customer_id)
  FROM order_extract e JOIN silver s ON e.order_id = s.order_id GROUP BY e.order_id
  UNION ALL
  SELECT e.order_id, 'order_status',
         bool_or(lower(trim(e.order_status, E' \t\n\x0b\f\r')) IS NOT DISTINCT FROM lower(trim(s.order_status, E' \t\n\x0b\f\r')))
  FROM order_extract e JOIN silver s ON e.order_id = s.order_id GROUP BY e.order_id
)
SELECT c.order_id, c.difference, z.extract_rows FROM compared c JOIN sizes z ON c.order_id = z.order_id WHERE NOT c.agrees
UNION ALL
SELECT order_id, 'not_in_feed', extract_rows FROM sizes WHERE order_id NOT IN (SELECT order_id FROM silver)
UNION ALL
SELECT order_id, 'not_in_extract', 0 FROM silver WHERE order_id NOT IN (SELECT order_id FROM order_extract)
