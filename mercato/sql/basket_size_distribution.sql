-- uses: fact_orders
WITH dp AS (SELECT order_id, count(DISTINCT product_id) AS n FROM order_line_extract GROUP BY 1)
SELECT f.total_items, count(*) AS orders, count(*) / sum(count(*)) OVER () AS share,
       CAST(coalesce(sum(f.total_amount), 0) AS DECIMAL(18,2)) AS revenue,
       avg(CASE WHEN f.total_items IS NOT NULL THEN dp.n END) AS distinct_products_avg
FROM fact_orders f LEFT JOIN dp ON f.order_id = dp.order_id
GROUP BY f.total_items
