-- uses: sold_lines, fact_orders, dim_product
SELECT CAST(date_trunc('month', CAST(timezone('UTC', f.order_purchase_timestamp) AS DATE)) AS DATE) AS month,
       p.product_category_name_english AS category, count(*) AS items,
       CAST(coalesce(sum(l.price), 0) AS DECIMAL(18,2)) AS revenue, count(DISTINCT l.order_id) AS orders
FROM sold_lines l JOIN fact_orders f ON l.order_id = f.order_id
LEFT JOIN dim_product p ON l.product_id = p.product_id
WHERE f.order_purchase_timestamp IS NOT NULL
GROUP BY 1, 2
