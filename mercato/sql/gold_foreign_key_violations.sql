-- uses: fact_orders, dim_product, dim_seller, dim_customer, feed_parsed
SELECT 'fact_order_items.order_id' AS relation, l.order_id AS key_value, count(*) AS child_rows,
       CASE WHEN l.order_id IN (SELECT order_id FROM feed_parsed WHERE order_id IS NOT NULL) THEN 'dropped_from_clean' ELSE 'not_in_feed' END AS reason
FROM order_line_extract l WHERE l.order_id IS NOT NULL AND l.order_id NOT IN (SELECT order_id FROM fact_orders) GROUP BY 2
UNION ALL
SELECT 'fact_order_items.product_id', product_id, count(*), NULL FROM order_line_extract
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM dim_product) GROUP BY 2
UNION ALL
SELECT 'fact_order_items.seller_id', seller_id, count(*), NULL FROM order_line_extract
WHERE seller_id IS NOT NULL AND seller_id NOT IN (SELECT seller_id FROM dim_seller) GROUP BY 2
UNION ALL
SELECT 'fact_orders.customer_id', customer_id, count(*), NULL FROM fact_orders
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dim_customer) GROUP BY 2
