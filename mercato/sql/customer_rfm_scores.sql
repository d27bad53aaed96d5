-- uses: orders_with_person
WITH p AS (
  SELECT customer_unique_id,
         (epoch_us(TIMESTAMPTZ '2023-09-01 00:00:00+00') - epoch_us(max(order_purchase_timestamp))) / 86400e6 AS recency_days,
         count(*) AS frequency, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(18,2)) AS monetary
  FROM orders_with_person WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1
)
SELECT customer_unique_id, recency_days, frequency, monetary,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / count(*) OVER ()) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency) - 1) / count(*) OVER ()) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary) - 1) / count(*) OVER ()) AS INTEGER) AS m_score
FROM p
