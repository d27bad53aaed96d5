-- uses: fact_orders
WITH m AS (
  SELECT CAST(date_trunc('month', CAST(timezone('UTC', order_purchase_timestamp) AS DATE)) AS DATE) AS month,
         CAST(coalesce(sum(total_amount), 0) AS DECIMAL(18,2)) AS revenue
  FROM fact_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1
)
SELECT a.month, a.revenue, b.revenue AS prev_revenue,
       CASE WHEN b.revenue <> 0 THEN CAST(a.revenue - b.revenue AS DOUBLE) / CAST(b.revenue AS DOUBLE) END AS growth
FROM m a LEFT JOIN m b ON b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)
