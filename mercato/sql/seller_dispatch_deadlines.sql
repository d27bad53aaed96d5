-- uses: silver
WITH due AS (
  SELECT seller_id, order_id,
         CAST(CASE WHEN regexp_matches(shipping_limit_date, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:?\d{2})?$')
              THEN try_strptime(regexp_replace(regexp_replace(shipping_limit_date, 'Z$', '+00:00'), '^(\d{4}-\d{2}-\d{2})T', '\1 ') || CASE WHEN regexp_matches(shipping_limit_date, '(Z|[+-]\d{2}:?\d{2})$') THEN '' ELSE '+00:00' END,
                                ['%Y-%m-%d %H:%M:%S%z', '%Y-%m-%d %H:%M:%S.%f%z']) END AS TIMESTAMPTZ) AS deadline
  FROM order_line_extract
),
sent AS (
  SELECT d.seller_id, (epoch_us(s.order_delivered_carrier_date) - epoch_us(d.deadline)) / 3.6e9 AS hours
  FROM due d JOIN silver s ON d.order_id = s.order_id
  WHERE d.deadline IS NOT NULL AND s.order_delivered_carrier_date IS NOT NULL
)
SELECT seller_id, count(*) AS lines, count(*) FILTER (WHERE hours > 0) AS late_lines,
       count(*) FILTER (WHERE hours > 0) / count(*) AS late_share,
       avg(hours) FILTER (WHERE hours > 0) AS avg_hours_late
FROM sent GROUP BY seller_id
