-- uses: silver
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_estimated_delivery_date,
       order_delivered_customer_date,
       (epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date)) / 86400e6 AS days_late
FROM silver
WHERE order_delivered_customer_date > order_estimated_delivery_date
