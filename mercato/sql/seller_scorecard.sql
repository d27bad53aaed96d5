-- uses: sold_lines, fact_orders
WITH so AS (
  SELECT l.seller_id, l.order_id, count(*) AS items, sum(l.price) AS rev, sum(l.freight_value) AS fr
  FROM sold_lines l GROUP BY 1, 2
),
o AS (
  SELECT order_id,
         coalesce(order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL AND order_delivered_customer_date IS NOT NULL, false) AS dlv,
         (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400e6 AS days,
         order_estimated_delivery_date IS NOT NULL AS has_est,
         order_delivered_customer_date > order_estimated_delivery_date AS late
  FROM fact_orders
)
SELECT so.seller_id, count(*) AS orders, CAST(sum(items) AS BIGINT) AS items,
       CAST(coalesce(sum(rev), 0) AS DECIMAL(18,2)) AS revenue, CAST(coalesce(sum(fr), 0) AS DECIMAL(18,2)) AS freight,
       count(*) FILTER (WHERE dlv) AS delivered_orders,
       avg(CASE WHEN dlv THEN days END) AS avg_delivery_days,
       CAST(count(*) FILTER (WHERE dlv AND has_est AND late) AS DOUBLE) / nullif(count(*) FILTER (WHERE dlv AND has_est), 0) AS late_share
FROM so JOIN o ON so.order_id = o.order_id
GROUP BY 1
