-- uses: fact_orders
WITH d AS (
  SELECT CAST(timezone('UTC', order_purchase_timestamp) AS DATE) AS purchase_date,
         CAST(coalesce(sum(total_amount), 0) AS DECIMAL(18,2)) AS revenue, count(*) AS orders
  FROM fact_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1
)
SELECT purchase_date, revenue,
       CAST(sum(revenue) OVER (ORDER BY purchase_date) AS DECIMAL(18,2)) AS cumulative_revenue,
       orders, CAST(sum(orders) OVER (ORDER BY purchase_date) AS BIGINT) AS cumulative_orders
FROM d
