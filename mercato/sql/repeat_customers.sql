-- uses: orders_with_person
SELECT customer_unique_id, count(*) AS orders, count(DISTINCT customer_id) AS customer_ids,
       min(order_purchase_timestamp) AS first_purchase, max(order_purchase_timestamp) AS last_purchase,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(18,2)) AS revenue
FROM orders_with_person GROUP BY 1 HAVING count(*) >= 2
