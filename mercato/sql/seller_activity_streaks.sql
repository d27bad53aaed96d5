-- uses: sold_lines, fact_orders
WITH a AS (
  SELECT DISTINCT l.seller_id, CAST(date_trunc('month', CAST(timezone('UTC', f.order_purchase_timestamp) AS DATE)) AS DATE) AS month
  FROM sold_lines l JOIN fact_orders f ON l.order_id = f.order_id
  WHERE f.order_purchase_timestamp IS NOT NULL
),
i AS (SELECT seller_id, month, year(month) * 12 + month(month) - row_number() OVER (PARTITION BY seller_id ORDER BY month) AS island FROM a)
SELECT seller_id, min(month) AS first_month, max(month) AS last_month, CAST(count(*) AS INTEGER) AS months
FROM i GROUP BY seller_id, island
