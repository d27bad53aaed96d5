-- uses: orders_with_person
SELECT order_id, customer_unique_id,
       CAST(row_number() OVER w AS INTEGER) AS order_number,
       (epoch_us(order_purchase_timestamp) - epoch_us(lag(order_purchase_timestamp) OVER w)) / 86400e6 AS days_since_previous
FROM orders_with_person WHERE order_purchase_timestamp IS NOT NULL
WINDOW w AS (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id)
