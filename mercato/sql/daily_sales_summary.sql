-- uses: fact_orders
SELECT CAST(timezone('UTC', order_purchase_timestamp) AS DATE) AS purchase_date, count(*) AS orders,
       CAST(coalesce(sum(total_items), 0) AS BIGINT) AS items,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(18,2)) AS revenue,
       CAST(coalesce(sum(total_freight), 0) AS DECIMAL(18,2)) AS freight,
       CAST(sum(total_amount) AS DOUBLE) / nullif(count(total_amount), 0) AS avg_order_value
FROM fact_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1
