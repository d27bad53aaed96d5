-- uses: orders_with_person
SELECT CAST(date_trunc('month', CAST(timezone('UTC', order_purchase_timestamp) AS DATE)) AS DATE) AS month,
       count(*) AS orders, count(DISTINCT customer_unique_id) AS people
FROM orders_with_person WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1
