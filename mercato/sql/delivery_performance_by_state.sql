-- uses: fact_orders, dim_customer
SELECT c.customer_state, count(*) AS delivered_orders,
       avg((epoch_us(f.order_delivered_customer_date) - epoch_us(f.order_purchase_timestamp)) / 86400e6) AS avg_delivery_days,
       avg((epoch_us(f.order_delivered_customer_date) - epoch_us(f.order_estimated_delivery_date)) / 86400e6) AS avg_days_vs_estimate,
       count(*) FILTER (WHERE f.order_delivered_customer_date > f.order_estimated_delivery_date) AS late_orders,
       CAST(count(*) FILTER (WHERE f.order_delivered_customer_date > f.order_estimated_delivery_date) AS DOUBLE)
         / nullif(count(f.order_estimated_delivery_date), 0) AS late_share
FROM fact_orders f LEFT JOIN dim_customer c ON f.customer_id = c.customer_id
WHERE f.order_status = 'delivered' AND f.order_purchase_timestamp IS NOT NULL AND f.order_delivered_customer_date IS NOT NULL
GROUP BY 1
