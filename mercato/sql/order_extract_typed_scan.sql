SELECT order_id, customer_id, order_status,
       try_strptime(replace(order_purchase_timestamp, 'T', ' ') || '+00:00', '%Y-%m-%d %H:%M:%S%z') AS order_purchase_timestamp,
       order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
FROM order_extract
WHERE regexp_matches(order_purchase_timestamp, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$')
  AND try_strptime(replace(order_purchase_timestamp, 'T', ' ') || '+00:00', '%Y-%m-%d %H:%M:%S%z') IS NOT NULL
