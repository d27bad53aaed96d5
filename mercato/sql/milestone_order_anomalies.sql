-- uses: silver
SELECT order_id, 'approved_before_purchase' AS anomaly, order_status FROM silver WHERE order_approved_at < order_purchase_timestamp
UNION ALL SELECT order_id, 'carrier_before_approval', order_status FROM silver WHERE order_delivered_carrier_date < order_approved_at
UNION ALL SELECT order_id, 'delivered_before_carrier', order_status FROM silver WHERE order_delivered_customer_date < order_delivered_carrier_date
UNION ALL SELECT order_id, 'delivered_without_time', order_status FROM silver WHERE order_status = 'delivered' AND order_delivered_customer_date IS NULL
UNION ALL SELECT order_id, 'delivered_without_carrier', order_status FROM silver WHERE order_status = 'delivered' AND order_delivered_carrier_date IS NULL
UNION ALL SELECT order_id, 'time_without_delivered', order_status FROM silver WHERE order_delivered_customer_date IS NOT NULL AND order_status <> 'delivered'
UNION ALL SELECT order_id, 'status_not_allowed', order_status FROM silver
  WHERE order_status IS NULL OR order_status NOT IN ('delivered', 'shipped', 'canceled', 'processing', 'unavailable', 'invoiced', 'approved', 'created')
