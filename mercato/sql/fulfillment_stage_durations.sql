-- uses: silver
SELECT order_id, order_status,
       (epoch_us(order_approved_at) - epoch_us(order_purchase_timestamp)) / 3600e6 AS approval_hours,
       (epoch_us(order_delivered_carrier_date) - epoch_us(order_approved_at)) / 86400e6 AS handover_days,
       (epoch_us(order_delivered_customer_date) - epoch_us(order_delivered_carrier_date)) / 86400e6 AS transit_days,
       (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400e6 AS total_days
FROM silver
