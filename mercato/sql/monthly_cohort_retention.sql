-- uses: orders_with_person
WITH a AS (
  SELECT DISTINCT customer_unique_id,
         CAST(date_trunc('month', CAST(timezone('UTC', order_purchase_timestamp) AS DATE)) AS DATE) AS month
  FROM orders_with_person WHERE order_purchase_timestamp IS NOT NULL
),
c AS (SELECT customer_unique_id, min(month) AS cohort_month FROM a GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_month, CAST(datediff('month', c.cohort_month, a.month) AS INTEGER) AS months_since,
       s.cohort_size, count(*) AS active, count(*) / s.cohort_size AS retention
FROM a JOIN c USING (customer_unique_id) JOIN s USING (cohort_month)
GROUP BY 1, 2, 3
