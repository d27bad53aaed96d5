-- uses: sold_lines, fact_orders, dim_seller, dim_customer
SELECT s.seller_state, c.customer_state, count(*) AS items, count(DISTINCT l.order_id) AS orders,
       CAST(coalesce(sum(l.freight_value), 0) AS DECIMAL(18,2)) AS freight, avg(CAST(l.freight_value AS DOUBLE)) AS avg_freight
FROM sold_lines l
LEFT JOIN dim_seller s ON l.seller_id = s.seller_id
LEFT JOIN fact_orders f ON l.order_id = f.order_id
LEFT JOIN dim_customer c ON f.customer_id = c.customer_id
GROUP BY 1, 2
